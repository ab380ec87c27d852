"""DuckDB SQL equivalents of the column functions, used by the ``*_sql`` modules.

Each takes a string-valued SQL expression. They are implemented independently of the Spark
expressions so that the two can be tested against each other.
"""


def _part(text: str, pattern: str) -> str:
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS INTEGER)"


def iso_date(text: str) -> str:
    year = _part(text, r"^ *(\d{4})")
    month = _part(text, r"^ *\d{4}-(\d+)")
    day = _part(text, r"^ *\d{4}-\d+-(\d+)")
    date_pattern = r"(?s)\d{4}(-\d\d?(-\d\d?([T ].*)?)?)?"
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{date_pattern}') AND {year} > 0
        THEN try(make_date({year}, coalesce({month}, 1), coalesce({day}, 1))) END"""


def iso_timestamp(text: str) -> str:
    time = f"regexp_extract(trim({text}, ' '), '(?s)[T ].*')"
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    return f"""({iso_date(text)}) + CASE WHEN {time} = '' THEN TIME '00:00:00'
        WHEN regexp_full_match({time}, '{time_pattern}') THEN TRY_CAST({time}[2:] AS TIME) END"""


def plain_decimal(text: str, dtype: str = "DOUBLE") -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?\d+(\.\d+)? *')
        THEN TRY_CAST(trim({text}) AS {dtype}) END"""


def whole_number(text: str, dtype: str = "INTEGER") -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *')
        THEN TRY_CAST(trim({text}) AS {dtype}) END"""


def layout(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d\d') THEN 'slashed'
        WHEN regexp_full_match({text}, '[1-9]\d\d\d-\d\d?-\d\d?') THEN 'year first'
        WHEN regexp_full_match({text}, '\d\d?-[A-Za-z]{{3}}-[1-9]\d\d\d') THEN 'month name' END"""


def skewable_date(text: str) -> str:
    date = f"""CAST(CASE {layout(text)}
        WHEN 'slashed' THEN try(try_strptime({text}, '%d/%m/%y'))
        WHEN 'year first' THEN try(try_strptime({text}, '%Y-%m-%d'))
        WHEN 'month name' THEN try(try_strptime({text}, '%d-%b-%Y')) END AS DATE)"""
    return f"list_filter([{date}], lambda day: day + 5 <= DATE '9999-12-31')[1]"


def encrypt(text: str) -> str:
    return f"sha256(nullif({text}, ''))"


def skew(text: str) -> str:
    return f"""coalesce(list_transform([{skewable_date(text)} + 5], lambda moved:
        CASE {layout(text)} WHEN 'slashed' THEN strftime(moved, '%d/%m/%y')
            WHEN 'year first' THEN strftime(moved, '%Y-%m-%d')
            ELSE strftime(moved, '%d-%b-%Y') END)[1], nullif({text}, ''))"""


def band(number: str) -> str:
    low = f"CAST(floor(TRY_CAST(trunc({number}) AS INTEGER) / 10) * 10 AS BIGINT)"
    return f"({low} || '-' || ({low} + 9))"


def generalize(text: str) -> str:
    return band(plain_decimal(rf"regexp_replace({text}, '\.\d+( *)$', '.0\1')"))


def recode(text: str) -> str:
    return f"CASE {text} WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END"


def apply_masks(text: str, masks: str) -> str:
    """Build a SQL expression that applies a list of masks to ``text`` in order."""
    return f"""list_reduce(list_prepend({text}, coalesce({masks}, [])), lambda held, mask: CASE mask
        WHEN 'encrypt' THEN {encrypt("held")}
        WHEN 'skew' THEN {skew("held")}
        WHEN 'generalize' THEN {generalize("held")}
        WHEN 'recode' THEN {recode("held")}
        WHEN 'redact' THEN left(held, 0) END)"""


def is_bad(text: str, mask: str) -> str:
    return f"""coalesce(CASE {mask}
        WHEN 'recode' THEN ({recode(text)}) IS NULL
        WHEN 'skew' THEN {skew(text)} = {text}
        WHEN 'generalize' THEN {text} IS NOT NULL AND {generalize(text)} IS NULL END, false)"""
