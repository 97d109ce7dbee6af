"""Text corpus preprocessing for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite input
columns of the same name and preserve the rest. Text offsets are zero-based and measured in code
points, and end offsets are exclusive.

Nothing else in the library depends on this package.
"""

from gustline.session import register_module_by_value

register_module_by_value(__name__)
