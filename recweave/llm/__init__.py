"""Training-data operators: quality rules and scores, de-duplication, packing, tokenising, licences and web archives."""
