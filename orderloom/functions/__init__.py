"""Column expressions: amounts, calendar periods, the feed's text format and product spellings."""
