"""A Spark data mart for upvotes and downvotes on categorised, tagged images.

``functions`` contains column expressions, ``operators`` and ``models`` provide DataFrame transformations, ``sources``
reads and publishes tables, and ``plans`` and ``streaming`` compose them into jobs.
"""

from votemart.session import build_session
from votemart.sources.mart import Mart

__all__ = ["Mart", "build_session"]
