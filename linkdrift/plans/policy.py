"""Configuration options for a refresh."""

from dataclasses import dataclass

from linkdrift.operators.categories import RANKED_CATEGORIES
from linkdrift.operators.outdatedness import GapDirection
from linkdrift.operators.pages import IdentityStrategy


@dataclass(frozen=True)
class Policy:
    """Refresh options. By default, only conflicts cause deletes, and conflicts and ties are resolved without failing."""

    identity: IdentityStrategy = IdentityStrategy.NAME
    """Whether a re-created page keeps its old id or takes the new one."""
    prune: bool = False
    """Delete pages and links missing from the snapshot, instead of retaining them indefinitely."""
    max_removed_share: float = 1.0
    """Fail if a load removes more than this fraction of a base table, e.g. when pruning with an incomplete snapshot."""
    fail_on_conflict: bool = False
    """Fail if a page is renamed to another page's name, instead of quarantining the other page."""
    fail_on_tie: bool = False
    """Fail if pages tie for most outdated in a ranked category, instead of breaking the tie by smallest id."""
    direction: GapDirection = GapDirection.SOURCE_MINUS_TARGET
    """The direction in which the time gap between a page and its link targets is measured."""
    places: int = RANKED_CATEGORIES
    """The number of categories to include in the rankings."""


DEFAULT_POLICY = Policy()
