"""DataFrame -> DataFrame building blocks shared by the jobs."""

from quarry.operators.dedup import first_per_key
from quarry.operators.ranking import top_n_per_group, top_k, ordered_members
from quarry.operators.ranges import aligned_blocks, range_join, range_lookup
from quarry.operators.sampling import md5_sample

__all__ = ["first_per_key", "top_n_per_group", "top_k", "ordered_members",
           "aligned_blocks", "range_join", "range_lookup", "md5_sample"]
