"""Column expressions: value cleaning, count-array scores and bin lookup."""

from classbins.functions.binning import bin_id, bin_id_from_array
from classbins.functions.numeric import clean_double, parse_decimal_text, truncated_label
from classbins.functions.scores import SCORE_DECIMALS, score_key, term

__all__ = [
    "SCORE_DECIMALS",
    "bin_id",
    "bin_id_from_array",
    "clean_double",
    "parse_decimal_text",
    "score_key",
    "term",
    "truncated_label",
]
