"""Aviation: airports, planes and flights - flags, cleaning, the wide table and reports."""
