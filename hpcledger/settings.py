"""Site-specific configuration that the loaders need but the dump files don't provide."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Site:
    """Names and defaults applied when loading a computing centre's dumps.

    Attributes:
        system: the system that the account and quota logs describe, and that owns the scratch space.
        global_system: the placeholder system for long-term file systems, which are mounted on all systems.
        scratch_point: the name of the scratch storage point.
        global_prefix: the name prefix shared by all long-term storage points.
        combined_queue: the queue assigned to account log usage, since those logs have no per-queue breakdown.
        combined_weight: the charge rate of ``combined_queue``, in service units per CPU hour.
        storage_scheme: the funding scheme assigned to quotas, since they don't specify one.
    """

    system: str = "hpc1"
    global_system: str = "global"
    scratch_point: str = "scratch"
    global_prefix: str = "gdata"
    combined_queue: str = "combined"
    combined_weight: float = 2.0
    storage_scheme: str = "Combined"


DEFAULT_SITE = Site()
