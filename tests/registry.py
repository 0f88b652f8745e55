from keyledger.catalog import catalogue

QUERIES = catalogue()
