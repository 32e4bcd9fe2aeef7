"""SQL expressions (DuckDB dialect) shared by the statements that describe what jobs return."""

# Unicode whitespace as Python's str.isspace() sees it, spelled out for engines whose \s is ASCII-only.
_SQL_WS = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

SQL_CLEAN_TEXT = (
    "regexp_replace(regexp_replace(lower(replace(regexp_replace(regexp_replace(regexp_replace(text, "
    f"'http[^{_SQL_WS}]+', '', 'g'), '@[A-Za-z0-9]+', '', 'g'), '#[A-Za-z0-9]+', '', 'g'), 'RT', '')), "
    f"'^[{_SQL_WS}]+', ''), '[{_SQL_WS}]+$', '')"
)

# Word-index tokens: punctuation except the apostrophe, tab and newline become spaces.
SQL_TOKENS = (
    "list_filter(string_split(regexp_replace(lower({src}), "
    "'[!\"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{{|}}~\\t\\n]', ' ', 'g'), ' '), lambda x: x <> '')"
)
