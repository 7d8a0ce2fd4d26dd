"""Text corpus preparation for language model training.

Each operator takes and returns DataFrames. ``jobs`` runs them over a directory of tables. Nothing else
in the library imports this package, so it can be omitted from an installation.

All operators handle edge cases the same way, unless their docstring says otherwise:

* Null text is treated as empty, and a null id is treated as a regular id.
* Texts are processed in full, regardless of length.
* Duplicate rows get identical results, and empty input gives an empty result.
* Columns that an operator does not read have no effect on it. A pass-through column with the
  same name as an output column is overwritten.
"""

from reelforge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
