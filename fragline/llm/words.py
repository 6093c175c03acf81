"""Text of Arrow batches as UTF-8 bytes, whose ``split()`` parts words at ASCII white space."""

from collections.abc import Iterator

import pyarrow as pa


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of a string column as bytes, one at a time; a null text is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
