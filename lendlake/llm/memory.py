"""Limit the memory footprint of reused Python workers."""

import pyarrow as pa


def release_freed_memory() -> None:
    """Release freed memory to the OS so that peak usage does not accumulate across tasks.

    Arrow and numpy allocate from different heaps, and neither can reuse what the other has freed.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
