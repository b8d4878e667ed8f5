"""Find personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

All of it runs as built-in column functions. A pattern's matches come from
``regexp_extract_all`` and the text between them from ``split``; their lengths
add up to the positions. Quantifiers are possessive and a match may only start
where a run of its characters starts (or the last match ended), so long runs
without a match take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEARBY = 40
#: Between two items of a list: no digits, and one short word at most.
SEPARATOR = r"^[^\p{L}\p{N}]*+(?:\p{L}{1,3}+[^\p{L}\p{N}]*+)?$"


class Kind(NamedTuple):
    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str  # words that, shortly before or after a match, add 0.4 to its score
    hint: str = ""  # a text without this has no match


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of ten."""
    turned = F.reverse(number)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(turned, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and A-Z read as 10-35, leaves 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substr(moved, place, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def is_card(match: Column) -> Column:
    return F.length(digits(match)).between(14, 19) & luhn(digits(match))


def is_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def always(match: Column) -> Column:
    return F.lit(True)


EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
SECRET = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+(?![A-Za-z0-9])"

#: In order of preference where spans start together. The first four need no context.
KINDS = (
    Kind("email", EMAIL, always, 0.9, "mail|contact", "@"),
    Kind("ip", ADDRESS, is_address, 0.6, r"\bip\b|address|host|server", "."),
    Kind("card", CARD, is_card, 0.8, "card|visa|payment|credit"),
    Kind("phone", PHONE, lambda x: F.length(digits(x)).between(10, 15), 0.7, "phone|call|tel|mobile", "+"),
    Kind("iban", ACCOUNT, mod_97, 0.8, "iban|account|bank"),
    Kind("ssn", SOCIAL, always, 0.3, "social|ssn|security", "-"),
    Kind("secret", SECRET, always, 0.2, "password|passwd|token|secret|api.?key"),
    Kind("secret", r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])", always, 0.9, "key|aws", "AKIA"),
)
BASE = ("email", "ip", "card", "phone")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def spans_of(text: Column, rank: int, kind: Kind, least: float) -> Column:
    """The confirmed matches of one kind that score at least ``least``.

    Context is sought in the ``NEARBY`` characters on both sides of a match,
    other matches included. Items of a list share what stands before the first.
    """
    none = F.array().cast(SPAN)

    def located(x: Column) -> Column:
        matches, gaps, following = x["matches"], x["gaps"], x["following"]

        def step(state: Column, match: Column) -> Column:
            gap = F.get(gaps, state["k"])
            start = state["at"] + F.length(gap)
            end = start + F.length(match)
            before = F.concat(state["tail"], F.right(gap, F.lit(NEARBY)))
            led = (state["led"] & gap.rlike(SEPARATOR)) | F.lower(F.right(before, F.lit(NEARBY))).rlike(kind.context)
            after = F.left(F.array_join(F.slice(following, state["k"] + 1, F.lit(NEARBY)), ""), F.lit(NEARBY))
            near = led | F.lower(after).rlike(kind.context)
            score = F.round(F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0)), 2)
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score")
            )
            keep = kind.confirmed(match) & (score >= least)
            return F.struct(
                (state["k"] + 1).alias("k"),
                end.alias("at"),
                F.right(F.concat(before, F.right(match, F.lit(NEARBY))), F.lit(NEARBY)).alias("tail"),
                led.alias("led"),
                F.when(keep, F.concat(state["found"], F.array(span).cast(SPAN))).otherwise(state["found"]).alias("found"),
            )

        begin = F.struct(F.lit(0).alias("k"), F.lit(0).alias("at"), F.lit("").alias("tail"), F.lit(False).alias("led"), none.alias("found"))
        return F.aggregate(matches, begin, step, lambda state: state["found"])

    def with_gaps(matches: Column) -> Column:
        return F.struct(matches.alias("matches"), F.when(F.size(matches) > 0, F.split(text, kind.pattern, -1)).alias("gaps"))

    def with_following(x: Column) -> Column:
        """Adds, for each match, the beginning of what stands between its end and the end of the next one."""

        def begins(match: Column, k: Column) -> Column:
            return F.concat(F.left(F.get(x["gaps"], k + 1), F.lit(NEARBY)), F.left(F.coalesce(F.get(x["matches"], k + 1), F.lit("")), F.lit(NEARBY)))

        return F.struct(x["matches"].alias("matches"), x["gaps"].alias("gaps"), F.transform(x["matches"], begins).alias("following"))

    found = F.array(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
    for bind in (with_gaps, with_following, located):  # each binds what the one before made, so that it is made once
        found = F.transform(found, bind)
    return F.when(text.contains(kind.hint), found[0]).otherwise(none) if kind.hint else found[0]


def find_spans(df: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``pii``: the spans of personal data in each whole text, by start, then kind.

    A span has start and end (code points, end exclusive), kind and score. The
    kinds are those of ``KINDS``; matches of one kind don't overlap, those of
    two kinds may. Null and empty texts have no spans. A column already called
    ``pii`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [spans_of(whole, rank, kind, least) for rank, kind in enumerate(KINDS)]
    return df.withColumn("pii", F.array_sort(F.concat(*found)))
