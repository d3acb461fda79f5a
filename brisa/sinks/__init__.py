"""Writers: the table store and the raw JSON lake."""
