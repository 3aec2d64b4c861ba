"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and sharding.

Nothing else in the library depends on this package.
"""

from campusworks.session import register_pickle_by_value

register_pickle_by_value(__name__)
