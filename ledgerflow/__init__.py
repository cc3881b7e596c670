"""Payment-ledger analytics and product-return processing on Apache Spark."""
