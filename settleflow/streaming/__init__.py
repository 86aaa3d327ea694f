"""Structured Streaming versions of the staging loads and marts.

Every stream writes through ``foreachBatch`` into a ``TableStore`` with a
checkpoint below the shared scratch folder. Each micro-batch merge is
idempotent and independent of arrival order (the newest version wins, the
earliest fetch decides delivery fields), so a replayed micro-batch, a restart
from the checkpoint or a different split all end with the batch result.
"""
