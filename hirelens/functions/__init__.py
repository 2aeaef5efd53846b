"""Column -> Column helpers built only from Spark's own SQL functions."""

from .parsing import (
    is_iso_date_text,
    is_number_text,
    list_text_to_array,
    parse_posted_date,
    parse_salary,
    run_date,
    run_timestamp,
    trim_whitespace,
)
from .text import clean_description, normalize_name, strip_html_tags, collapse_whitespace
from .matching import match_terms, term_pattern, tools_text
