"""orderflow: order-sync analytics on Spark.

Webhooks from the marketplaces are verified, deduplicated and folded into order state;
ERP orders are fanned out to an outbox whose replies drive retries and dead letters;
bronze, silver and gold tables feed latency, throughput and failure marts; operator
lookups and repairs run in bulk; metrics and alerts are computed from scraped samples.

Layers: ``functions`` (column helpers), ``sources`` (schemas, reads, writes, ids,
bronze loads), ``operators`` (DataFrame operators), ``plans`` (jobs over a table root)
and ``streaming`` (Structured Streaming jobs).
"""
