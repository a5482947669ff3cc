"""Finding and masking personal data, in SQL functions only and without a shuffle.

Regular expressions propose spans. Validators confirm them: Luhn for cards, mod-97 for bank accounts,
ranges and digit counts for the rest. Words nearby then raise or lower each span's score.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.llm.frames import let

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.3
MIN_SCORE = 0.5

# Words which suggest that a number nearby identifies a thing and not a person.
NEGATIVE_CONTEXT_PATTERN = (
    "version|build|release|order|invoice|serial|isbn|sku|tracking"
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""

    def weighted(character: Column, place: Column) -> Column:
        product = character.cast("int") * (1 + place % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def checked(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weighted),
            F.lit(0),
            lambda a, b: a + b,
        )
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), checked)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """15 to 34 characters that leave 1 modulo 97 once the first four are moved to the end, with A as 10."""

    def step(rest: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), step) == 1
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A text is searched for ``pattern`` only if it matches the cheaper ``needs``, as every match must.
    A confirmed span starts from ``score``. Those of a ``certain`` kind are reported whatever the context.
    """

    kind: str
    pattern: str
    needs: str
    confirm: Callable[[Column], Column]
    score: float
    cues: str
    certain: bool = False


# Possessive repeats and the look-behinds at the start change no match. They keep the search linear
# and off the stack on very long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        confirm=lambda value: F.lit(True),
        score=0.8,
        cues="e-?mail|mailto|contact|write",
        certain=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=r"\.[0-9]",
        confirm=_is_ip,
        score=0.6,
        cues="ip|address|host|client|server",
        certain=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        needs=r"[0-9](?:[ -]?[0-9]){12}",
        confirm=_is_card,
        score=0.65,
        cues="card|credit|debit|visa|mastercard|amex|cvv",
        certain=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        needs=r"\+[0-9]",
        confirm=_is_phone,
        score=0.6,
        cues="phone|telephone|tel|call|mobile|fax",
        certain=True,
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        needs="[A-Z][A-Z][0-9][0-9]",
        confirm=_is_iban,
        score=0.85,
        cues="iban|account|bank|transfer",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs="-[0-9][0-9]-",
        confirm=_is_social_security_number,
        score=0.35,
        cues="ssn|social security|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        needs="[0-9]{3}[ .-][0-9]{4}",
        confirm=_is_phone,
        score=0.3,
        cues="phone|telephone|tel|call|mobile|fax",
    ),
)


def detect_pii_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """The spans (``kind``, ``start``, ``end``, ``score``) in a text, by kind as in ``RECOGNIZERS``, then by start.

    Positions count code points from 0, and the end is exclusive. Within a kind, matches are leftmost and
    do not overlap, and one that fails its validator is dropped without trying a part of it. Spans of
    different kinds may overlap. A null text has none.
    """
    nothing = F.array().cast(_SPANS_TYPE)
    per_kind = (
        F.when(
            text.rlike(recognizer.needs), _apply_recognizer(text, recognizer, min_score)
        ).otherwise(nothing)
        for recognizer in RECOGNIZERS
    )
    return F.when(text.rlike("[0-9@]"), F.concat(*per_kind)).otherwise(nothing)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Per input row: ``doc_id``, its ``personal_spans`` as ``spans``, and the ``masked_text``.

    There each span is replaced by its kind, as in ``<email>``. Overlapping spans are masked as one,
    under the kind of the first. A null text gives no spans and an empty masked text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Behind a generator, the search is not copied into each expression or filter that uses its result.
    found = texts.select(
        "*",
        F.explode(F.array(detect_pii_spans(F.col("text"), min_score))).alias("spans"),
    )
    return found.select(
        "doc_id",
        "spans",
        _mask_spans(F.col("text"), F.col("spans")).alias("masked_text"),
    )


def _apply_recognizer(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """SQL does not say where matches are; that follows from their lengths and those of the gaps between them."""

    def spans(matches: Column, gaps: Column) -> Column:
        def span(end: Column, number: Column) -> Column:
            before = F.right(gaps[number], F.lit(CONTEXT_CHARACTERS))
            after = F.left(gaps[number + 1], F.lit(CONTEXT_CHARACTERS))
            found = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[number])).alias("start"),
                end.alias("end"),
                let(
                    F.concat_ws(" ", before, after),
                    lambda context: _score_context(context, recognizer),
                ).alias("score"),
            )
            return F.when(recognizer.confirm(matches[number]), found)

        steps = F.transform(
            matches, lambda match, number: F.length(gaps[number]) + F.length(match)
        )
        return F.transform(_prefix_scan(steps, lambda a, b: a + b), span)

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    proposed = let(
        matches,
        lambda found: let(
            F.split(text, recognizer.pattern), lambda gaps: spans(found, gaps)
        ),
    )
    return F.filter(
        proposed, lambda span: span["score"] >= (0 if recognizer.certain else min_score)
    )


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    def mentions(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    score = (
        recognizer.score
        + CONTEXT_BOOST * mentions(recognizer.cues)
        - NEGATIVE_CONTEXT_PENALTY * mentions(NEGATIVE_CONTEXT_PATTERN)
    )
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array by doubling; appending one at a time would take quadratic time."""

    def doubled(totals: Column, power: Column) -> Column:
        step = F.pow(2, power).cast("int")
        return F.transform(
            totals,
            lambda total, at: F.when(
                at >= step, combine(totals[at - step], total)
            ).otherwise(total),
        )

    return let(
        values,
        lambda own: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(own) + 1).cast("int")), own, doubled
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def rebuilt(characters: Column, ordered: Column, reached: Column) -> Column:
        def up_to(span: Column, number: Column) -> Column:
            done = F.coalesce(F.get(reached, number - 1), F.lit(0))
            between = F.array_join(
                F.slice(characters, done + 1, span["start"] - done), ""
            )
            return F.when(
                span["start"] >= done,
                F.concat(between, F.lit("<"), span["kind"], F.lit(">")),
            )

        return F.concat(
            F.array_join(F.transform(ordered, up_to), ""),
            F.substr(text, F.array_max(reached) + 1),
        )

    def with_order(ordered: Column) -> Column:
        reach = _prefix_scan(ordered["end"], F.greatest)
        return let(
            F.split(text, ""),
            lambda characters: let(
                reach, lambda ends: rebuilt(characters, ordered, ends)
            ),
        )

    by_start = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return F.when(F.size(spans) > 0, let(F.sort_array(by_start), with_order)).otherwise(
        text
    )
