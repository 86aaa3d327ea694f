"""settleflow: a Spark-native settlement warehouse for food-delivery data.

The package stages three source systems (a loyalty database, an order system of
versioned documents and a paged delivery API), builds dimensions and facts from
them and publishes two exact-decimal marts: a daily restaurant settlement and a
monthly courier ledger with rating-tiered payouts.

Layout:
    functions/  column expressions (money, time, JSON payloads, surrogate keys, payout tiers)
    operators/  DataFrame -> DataFrame building blocks (latest version, merges, checks, scans)
    sources/    readers for the raw tables, the paged API source and the warehouse table store
    plans/      the jobs: staging, dimensions, facts, marts and end-to-end flows
    streaming/  Structured Streaming versions of the staging and mart jobs
"""

__version__ = "0.1.0"
