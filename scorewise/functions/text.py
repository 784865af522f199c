"""Report text as Spark column expressions: bracket markup, lists and white space.

All functions build native expressions (no Python UDF), so they run inside the JVM on every
executor and apply to whole columns of report narratives and list items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bracket markup tokens and their HTML replacements, in the order the report format defines
# them. NL and /BOLD carry one trailing space.
HTML_TOKENS = {
    "UL": "<ul>",
    "/UL": "</ul>",
    "LI": "<li>",
    "/LI": "</li>",
    "BOLD": '<span style="font-weight:bold">',
    "NL": "<br/> ",
    "/BOLD": "</span> ",
}

# A token is '[' + the shortest run of one or more non-newline characters + ']', found by one
# left-to-right, non-overlapping scan.
TOKEN_PATTERN = r"\[([^\n]+?)\]"

# Every character treated as white space: ASCII controls TAB..CR, the file/group/record/unit
# separators, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE and
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = ("[\\u0009-\\u000D\\u001C-\\u001F\\u0020\\u0085\\u00A0\\u1680\\u2000-\\u200A"
                    "\\u2028\\u2029\\u202F\\u205F\\u3000]")


def _html_map() -> Column:
    pairs = []
    for name, html in HTML_TOKENS.items():
        pairs += [F.lit(name), F.lit(html)]
    return F.create_map(*pairs)


def markup_tokens(text: Column) -> Column:
    """Array of the token names found in ``text``, in scan order, repeats kept."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 1)


def render_markup(text: Column, channel: Column) -> Column:
    """Render bracket markup for channel exactly ``'HTML'``; other channels keep the text.

    Every token found by the scan whose name is known is replaced at each occurrence of
    ``'[' + name + ']'``, also inside a longer bracket run. Unknown tokens stay.
    """
    html = _html_map()
    known = F.filter(F.array_distinct(markup_tokens(text)), lambda t: F.map_contains_key(html, t))
    rendered = F.aggregate(
        known, text,
        lambda acc, t: F.replace(acc, F.concat(F.lit("["), t, F.lit("]")), F.element_at(html, t)))
    return F.when(channel.eqNullSafe(F.lit("HTML")), rendered).otherwise(text)


def unknown_tokens(text: Column, channel: Column) -> Column:
    """Token occurrences in ``text`` that the channel cannot replace (all of them off HTML)."""
    html = _html_map()
    tokens = markup_tokens(text)
    return F.when(channel.eqNullSafe(F.lit("HTML")),
                  F.filter(tokens, lambda t: ~F.map_contains_key(html, t))).otherwise(tokens)


def unknown_token_counts(df: DataFrame, text: str = "template", channel: str = "channel") -> DataFrame:
    """Occurrences per unknown token name over a whole corpus of narratives."""
    found = df.filter(F.col(text).isNotNull()).select(
        F.explode(unknown_tokens(F.col(text), F.col(channel))).alias("token"))
    return found.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def strip_whitespace(text: Column) -> Column:
    """Remove every white-space character, inner and Unicode ones included; NULL stays NULL."""
    return F.regexp_replace(text, F.lit(WHITESPACE_CLASS + "+"), F.lit(""))


def ordered_items(df: DataFrame, keys: Sequence[str], pos: str = "pos", tie: str = "entry_id",
                  item: str = "item") -> DataFrame:
    """One row per list (``keys``) with its non-NULL items ordered by pos (NULL last), then ``tie``.

    A list's items are one report list, so each array is bounded by what the report prints.
    """
    entry = F.when(F.col(item).isNotNull(),
                   F.struct(F.col(pos).isNull().alias("k0"), F.col(pos).alias("k1"), F.col(tie).alias("k2"),
                            F.col(item).alias("item")))
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_items"))
    return grouped.select(*keys, F.transform("_items", lambda e: e["item"]).alias("items"))


def bulleted_list(items: Column) -> Column:
    """``[UL]`` + ``[LI]item[/LI]`` per item + ``[/UL]``; an empty list gives ``[UL][/UL]``."""
    body = F.array_join(F.transform(items, lambda x: F.concat(F.lit("[LI]"), x, F.lit("[/LI]"))), "")
    return F.concat(F.lit("[UL]"), body, F.lit("[/UL]"))


def newline_list(items: Column) -> Column:
    """Each item followed by ``[NL][NL]``, the last included; an empty list gives ``''``."""
    return F.array_join(F.transform(items, lambda x: F.concat(x, F.lit("[NL][NL]"))), "")
