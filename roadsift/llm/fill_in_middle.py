"""Fill-in-the-middle training texts: some middle lines moved behind the rest of the text.

A text is a number of lines, which one regular expression counts. Its id draws two cuts, and a
pattern written for the row, with the two line counts in it, takes prefix, middle and suffix in a
single match. The groups are possessive, so the match runs through a text of any length without
backtracking or deep recursion.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, without

# A line with its end, or what follows the last one.
LINE = r"(?:[^\n]*+\n|[^\n]++)"
MARKS = ("<P>", "<S>", "<M>")
ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")

# The same digests from plain list functions, in DuckDB's SQL over the table of documents.
FILL_IN_MIDDLE_SQL = r"""
with texts as (
    select doc_id, coalesce(text, '') as text, sha256('7:' || doc_id) as h,
           regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') as lines
    from documents),
drawn as (
    select doc_id, text, lines, len(lines) as n,
           ('0x' || h[1:8])::bigint % (len(lines) + 1) as cut1,
           ('0x' || h[9:16])::bigint % (len(lines) + 1) as cut2,
           text = '' or contains(text, '<P>') or contains(text, '<S>') or contains(text, '<M>')
               as plain,
           ('0x' || h[25:32])::bigint % 100 < 50 as suffix_first
    from texts),
cut as (
    select *, array_to_string(lines[1:least(cut1, cut2)], '') as prefix,
           array_to_string(lines[least(cut1, cut2) + 1:greatest(cut1, cut2)], '') as middle,
           array_to_string(lines[greatest(cut1, cut2) + 1:], '') as suffix
    from drawn)
select doc_id, n, case when plain then 'plain' when suffix_first then 'spm' else 'psm' end as form,
       case when not plain then length(prefix) end as prefix_chars,
       case when not plain then length(middle) end as middle_chars,
       sha256(case when plain then text
                   when suffix_first then '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                   else '<P>' || prefix || '<S>' || suffix || '<M>' || middle end) as output_sha256,
       sha256(text) as restored_sha256
from cut
"""


def _template(*parts: str) -> str:
    """A replacement text: parts such as $1 stand for groups, all others for themselves."""
    return "".join(p if re.fullmatch(r"\$\d", p) else re.sub(r"([\\$])", r"\\\1", p) for p in parts)


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7,
                   marks: Sequence[str] = MARKS, id_col: str = "doc_id", text_col: str = "text",
                   ) -> DataFrame:
    """Add ``output``, the training text, and ``form``: ``plain``, ``psm`` or ``spm``.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these with the suffix
    in front (``spm``), the others as prefix, suffix, middle (``psm``). Each part follows its mark, and
    the middle comes last. A text that holds a mark stays plain, and so does an empty or null one.
    ``n`` counts its lines; ``prefix_chars`` and ``middle_chars`` are null for plain ones. All choices
    depend on ``seed`` and the id alone, so repeated rows come out alike; a null id counts as empty.
    Columns with these names are replaced.
    """
    prefix, suffix, middle = marks
    if len(set(marks)) < 3 or any(m[0] in other[1:] for m in marks for other in marks):
        raise ValueError("marks must differ, and no mark may begin with a character inside another")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def draw(i: int, size: Column | int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") % size

    text = F.coalesce(F.col(text_col), F.lit(""))
    units = F.regexp_count(text, F.lit(LINE)).cast("long")
    cuts = without(docs, *ADDED).withColumn("n", units).withColumns({
        "cut 1": draw(0, F.col("n") + 1), "cut 2": draw(1, F.col("n") + 1),
        "form": F.when((text == "") | F.greatest(*[F.contains(text, F.lit(m)) for m in marks])
                       | (draw(2, 100) >= rate), "plain")
        .when(draw(3, 100) < suffix_first, "spm").otherwise("psm")})
    first, last = F.least("cut 1", "cut 2"), F.greatest("cut 1", "cut 2")
    pattern = F.concat(F.lit(rf"(?s)\A({LINE}{{"), first, F.lit(rf"}}+)({LINE}{{"), last - first,
                       F.lit(r"}+)(.*+)\z"))
    arranged = F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(
        text, pattern, F.when(F.col("form") == "spm",
                              _template(suffix, "$3", prefix, "$1", middle, "$2"))
        .otherwise(_template(prefix, "$1", suffix, "$3", middle, "$2"))))
    done = cuts.withColumn("output", arranged)

    def place(mark: str) -> Column:
        return F.instr("output", F.lit(mark))

    after_prefix = F.when(F.col("form") == "spm", place(middle)).when(
        F.col("form") == "psm", place(suffix))
    return done.withColumns({
        "prefix_chars": (after_prefix - place(prefix) - len(prefix)).cast("long"),
        "middle_chars": F.when(F.col("form") != "plain", F.length("output") - place(middle) + 1
                               - len(middle)).cast("long"),
    }).select(*cuts.drop("n", "form", "cut 1", "cut 2").columns, *ADDED)


def restored(output: str | Column = "output", form: str | Column = "form",
             marks: Sequence[str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    prefix, suffix, middle = map(re.escape, marks)
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    return F.when(form == "psm", F.regexp_replace(
        output, rf"(?s)\A{prefix}(.*?){suffix}(.*?){middle}(.*+)\z", "$1$3$2")).when(
        form == "spm", F.regexp_replace(
            output, rf"(?s)\A{suffix}(.*?){prefix}(.*?){middle}(.*+)\z", "$2$3$1")).otherwise(output)


def rearranged_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Form, sizes and digests of every document's fill-in-the-middle text and of its restored text."""
    docs = fill_in_middle(read(spark, base_path, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
