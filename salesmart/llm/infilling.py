r"""Cut texts into prefix, middle and suffix for fill-in-the-middle training.

A text is a run of units (by default its lines). ``regexp_count`` gives their
number n; two cuts between units are drawn from a hash of the document's id.
Each row then gets a pattern of its own, whose counted groups ``(?:unit){a}+``
and ``(?:unit){b-a}+`` take exactly the units before and between the cuts, so
one match delivers all three parts and the replacement puts them in order.
Possessive groups never give a unit back, which keeps the match linear in the
text and its stack flat however many units there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import bring_back, set_aside
from salesmart.llm.words import text_of

#: A line with its line feed, or the last line without one.
LINE = r"[^\n]*+\n|[^\n]++"

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draw(key: Column, place: int) -> Column:
    """The ``place``-th group of eight hex digits of ``key`` as a number."""
    return F.conv(F.substring(key, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    documents: DataFrame,
    seed: int = 7,
    rate: int = 100,
    spm_rate: int = 50,
    unit: str = LINE,
) -> DataFrame:
    """Add ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` (code points, NULL if plain) and ``output``.

    ``rate`` percent of the documents are rearranged, ``spm_rate`` percent of
    those with the suffix first (``spm``), the others with the prefix first
    (``psm``). Everything else stays ``plain``: the text itself. Texts that
    hold one of the markers stay plain too, so :func:`restored` is exact.

    The cuts depend on ``doc_id`` and ``seed`` alone: repeated rows and reruns
    are cut alike, and a NULL id counts as an empty one. NULL and empty texts
    are plain and empty. An empty table gives an empty result. A text is
    worked on whole, in one row, whatever its length. Given columns stay, but
    those that share a name with an added column are replaced.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = set_aside(documents, text=text_of(), key=key)
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
    cut, other = (F.pmod(_draw(F.col("key"), i), F.col("n") + 1) for i in (0, 1))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | marked | (_draw(F.col("key"), 2) % 100 >= rate), "plain")
        .when(_draw(F.col("key"), 3) % 100 < spm_rate, "spm")
        .otherwise("psm")
    )
    rows = rows.select(
        "given", "text", "n", F.least(cut, other).alias("a"), F.greatest(cut, other).alias("b"), form.alias("form")
    )
    pattern = F.concat(
        F.lit(rf"\A((?:{unit}){{"),
        F.col("a").cast("string"),
        F.lit(rf"}}+)((?:{unit}){{"),
        (F.col("b") - F.col("a")).cast("string"),
        F.lit(r"}+)([\s\S]*+)"),
    )
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(
        f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"
    )
    plain = F.col("form") == "plain"
    output = F.when(plain, F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    rows = rows.select("given", "n", "form", output.alias("output"))
    parts = parts_of(F.col("output"), F.col("form"))
    rows = rows.withColumn("prefix_chars", F.length(parts[0]).cast("long")).withColumn(
        "middle_chars", F.length(parts[1]).cast("long")
    )
    return bring_back(rows, "n", "form", "prefix_chars", "middle_chars", "output")


def parts_of(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; NULL for plain ones."""
    first, rest = F.split_part(output, F.lit(SUFFIX), F.lit(1)), F.split_part(output, F.lit(SUFFIX), F.lit(2))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    before_middle = F.split_part(rest, F.lit(MIDDLE), F.lit(1))
    prefix = F.when(form == "psm", F.substr(first, F.lit(len(PREFIX) + 1))).when(
        form == "spm", F.split_part(before_middle, F.lit(PREFIX), F.lit(2))
    )
    suffix = F.when(form == "psm", before_middle).when(
        form == "spm", F.split_part(before_middle, F.lit(PREFIX), F.lit(1))
    )
    return prefix, F.when(form != "plain", middle), suffix


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, rebuilt from its result."""
    prefix, middle, suffix = parts_of(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))
