"""fourfold: Spark jobs for equipment transfers, installations, clinical transcriptions and heartbeat signals.

Every public operator is a lazy ``DataFrame -> DataFrame`` function; the jobs in
``fourfold.plans`` read the raw tables from a folder and compose them.
"""

__version__ = "0.1.0"
