"""Transform raw tables into staging views, company history, the star schema and data marts."""
