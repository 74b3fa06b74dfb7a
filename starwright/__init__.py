"""starwright: a Spark-native dimensional data pipeline.

Raw CRM and ERP extracts -> bronze (typed, as delivered) -> silver
(deduplicated, standardised, repaired, re-keyed) -> gold star schema
(customer and product dimensions with dense surrogate keys, sales fact),
guarded by a data-quality suite. Everything is DataFrame in, DataFrame out.
"""
