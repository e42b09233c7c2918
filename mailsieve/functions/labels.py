"""Fixed label encoding for the two e-mail classes."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

# Each class is encoded as its index in this tuple. Spam is the positive class for all metrics.
CLASSES = ("ham", "spam")


def encode_label(label_text: Column | str) -> Column:
    """Encode ham as 0, spam as 1 and anything else as null. Matching is exact after trimming spaces."""
    class_name = trim(label_text)
    return when(class_name == CLASSES[0], 0).when(class_name == CLASSES[1], 1)


def decode_label(label: Column) -> Column:
    """Return the class name for an encoded label."""
    return when(label == 0, CLASSES[0]).when(label == 1, CLASSES[1])
