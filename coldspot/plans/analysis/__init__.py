"""Analysis of heating demand, storage, prices and the relationships between them."""
