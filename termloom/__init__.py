"""Clinical terminology analytics on Spark: search concepts, build code sets and apply them."""

from termloom.policy import Policy
from termloom.session import build_session
from termloom.sources.catalog import Catalog
from termloom.vocabulary import Vocabulary

__all__ = ["Catalog", "Policy", "Vocabulary", "build_session"]
