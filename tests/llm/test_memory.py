"""Check that successive pipeline steps do not accumulate off-heap memory on executors."""

import re
from pathlib import Path

import pyarrow as pa

from shelfwatch.llm import batches
from shelfwatch.storage.scratch import stage


def get_rss_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_freed_non_arrow_memory_is_released_to_os():
    pool_backend = pa.default_memory_pool().backend_name
    blocks = [b"x" * (30_000 + i) for i in range(4000)]
    # Keep a few blocks alive to fragment the heap so the allocator cannot trim it automatically.
    blocks = blocks[49::50]
    rss_before_mb = get_rss_megabytes()
    batches.release_memory()
    assert get_rss_megabytes() < rss_before_mb - 60
    assert pa.default_memory_pool().backend_name == pool_backend


def test_staging_large_rows_avoids_large_native_buffers(spark):
    management = spark._jvm.java.lang.management
    mxbean_class = spark._jvm.java.lang.Class.forName(
        "java.lang.management.BufferPoolMXBean"
    )
    get_memory_used = mxbean_class.getMethod("getMemoryUsed", None)

    def get_buffer_pool_bytes():
        pools = management.ManagementFactory.getPlatformMXBeans(mxbean_class)
        return sum(get_memory_used.invoke(pool, None) for pool in pools)

    # Synthetic rows of 400 kB each.
    df = spark.range(150, numPartitions=1).selectExpr(
        "repeat(md5(string(id)), 12500) AS text"
    )
    bytes_before = get_buffer_pool_bytes()
    staged_df = stage(df, "long-rows")
    assert get_buffer_pool_bytes() - bytes_before < 16 * 2**20
    assert staged_df.filter("length(text) = 400000").count() == 150
