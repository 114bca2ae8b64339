"""Fitted models. Predictive models are trained only on earlier weeks and evaluated on later ones."""
