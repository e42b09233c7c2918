"""Text corpus preprocessing for language model training.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Reporting operators
return only their own output columns; operators that filter or rewrite documents preserve all input
columns, regardless of name. Nothing else in the library depends on this package.
"""

from mailsieve.runtime import register_module_by_value

register_module_by_value(__name__)
