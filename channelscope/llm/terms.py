"""Split a column of texts into terms with Arrow."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc


def terms_of(texts: pa.Array, separators: str) -> tuple[pa.Array, pa.Array]:
    """Every term of every text with the number of its row; only A to Z are lower-cased, null texts have none."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), separators)
    terms, rows = pieces.flatten(), pc.list_parent_indices(pieces)
    whole = pc.not_equal(terms, "")
    return rows.filter(whole), terms.filter(whole)
