"""Product return processing, with one task per line item to be returned."""
