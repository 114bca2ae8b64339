-- Whether the calendar of the default run date has the column date.
date BETWEEN DATE '1997-01-10' AND DATE '2028-03-27'
