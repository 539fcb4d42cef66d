"""Column expressions used by the operators and table jobs."""

from surco.functions.columns import (
    WIDE_DECIMAL,
    array_element,
    choose_columns,
    classify_labels,
    completed,
    decimal_fits,
    decimal_text,
    decode_labels,
    extract_year,
    format_list,
    json_fields,
    literal_map,
    override_by_range,
    parse_int_array,
    recode_yes_no,
    reconcile_answers,
    remap_codes,
    repair_values,
    replace_all,
    replace_first,
    replace_first_newline,
    to_stored_decimal,
    week_start,
    wide_decimal,
)

__all__ = [
    "WIDE_DECIMAL",
    "array_element",
    "choose_columns",
    "classify_labels",
    "completed",
    "decimal_fits",
    "decimal_text",
    "decode_labels",
    "extract_year",
    "format_list",
    "json_fields",
    "literal_map",
    "override_by_range",
    "parse_int_array",
    "recode_yes_no",
    "reconcile_answers",
    "remap_codes",
    "repair_values",
    "replace_all",
    "replace_first",
    "replace_first_newline",
    "to_stored_decimal",
    "week_start",
    "wide_decimal",
]
