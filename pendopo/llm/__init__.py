"""Text corpus preprocessing for LLM training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. See the README in this directory.
"""

from pendopo.shipping import register_module_by_value

register_module_by_value(__name__)
