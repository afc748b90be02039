"""Text corpus preprocessing for language-model training; see ``README.md`` in this folder.

Operators take a DataFrame with the columns ``doc_id`` and ``text``. Other columns pass through
unchanged, unless they share a name with an output column, which overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
