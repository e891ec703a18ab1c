"""Text expressions for product names and printed prices.

All of these are native Spark expressions (regular expressions and
higher-order array functions), so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"\d+(?:[.,]\d+)?"

# Dose units, longest first so that 'мкг' is not read as 'мг' or 'г'.
DOSE_UNITS = ("мкг", "мг", "мл", "г", "%")
# Pack-count units, longest spelling of each first.
COUNT_UNITS = ("штук", "шт", "таблеток", "таб", "капсул", "капс", "доз", "пакетиков")
# Dosage-form words dropped from the word part of a product key.
FORM_WORDS = (
    "таб", "таблетки", "таблетка", "капс", "капсулы", "капсула", "спрей", "капли", "мазь",
    "крем", "гель", "раствор", "сироп", "суспензия", "порошок", "аэрозоль", "ампулы",
    "ампула", "флакон", "пакет", "пакетик", "доза", "доз", "штук", "шт", "пастилки", "саше",
    "пластырь", "эмульсия", "лиофилизат",
)

_NOT_LETTER_AFTER = r"(?![a-zа-я])"
DOSE = NUMBER + r"\s*(?:" + "|".join(DOSE_UNITS) + ")" + _NOT_LETTER_AFTER
COUNT = (r"№\s*\d+|" + NUMBER + r"\s*(?:" + "|".join(COUNT_UNITS) + ")" + _NOT_LETTER_AFTER +
         "|" + NUMBER)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_price(col: str | Column) -> Column:
    """A printed price as a number: thousands spaces removed, comma as decimal point.

    The first number in the text is taken; text without one, empty text and
    null give null.
    """
    s = F.regexp_replace(_c(col), r"(?<=\d)[ \u00a0]+(?=\d)", "")
    s = F.regexp_replace(s, ",", ".")
    num = F.regexp_extract(s, r"\d+(?:\.\d+)?", 0)
    return F.when(num != "", num.cast("double"))


def fold_case(col: str | Column) -> Column:
    """Lower case with 'ё' read as 'е'."""
    return F.translate(F.lower(_c(col)), "ё", "е")


def normalize_name(col: str | Column) -> Column:
    """Lower case, 'ё' as 'е', runs of other than letters and digits as one space, trimmed."""
    s = F.regexp_replace(fold_case(col), r"[^\p{IsCyrillic}\p{IsLatin}0-9]+", " ")
    return F.trim(s)


def doses(col: str | Column) -> Column:
    """Doses in order of appearance, written as number with a point and unit ('0.5мг')."""
    found = F.regexp_extract_all(fold_case(col), F.lit(DOSE), 0)
    return F.transform(found, lambda d: F.regexp_replace(F.regexp_replace(d, r"\s+", ""), ",", "."))


def _without_doses(col: str | Column) -> Column:
    return F.regexp_replace(fold_case(col), DOSE, " ")


def counts(col: str | Column) -> Column:
    """Pack counts in order: numbers after '№', before a count unit, or outside any dose."""
    found = F.regexp_extract_all(_without_doses(col), F.lit(COUNT), 0)
    return F.transform(found, lambda m: F.regexp_replace(
        F.regexp_extract(m, NUMBER, 0), ",", "."))


def key_words(col: str | Column) -> Column:
    """Words of the name without quantities, one-letter tokens and dosage-form words."""
    rest = F.regexp_replace(_without_doses(col), COUNT, " ")
    tokens = F.split(normalize_name(rest), " ")
    forms = F.array(*[F.lit(w) for w in FORM_WORDS])
    return F.filter(tokens, lambda t: (F.length(t) > 1) & ~F.array_contains(forms, t))


def product_key(col: str | Column) -> Column:
    """Order-free key ``words | doses | counts``, each part sorted as text with repeats kept."""
    return F.when(_c(col).isNotNull(), F.concat_ws(
        " | ", F.array_join(F.array_sort(key_words(col)), " "),
        F.array_join(F.array_sort(doses(col)), " "),
        F.array_join(F.array_sort(counts(col)), " ")))


def char_ngrams(col: str | Column, n: int) -> Column:
    """Distinct n-grams of the text padded with a space at each end, sorted.

    A padded text shorter than ``n`` is its own only gram; null stays null.
    """
    def grams(text: Column) -> Column:
        size = F.length(text)
        found = F.transform(F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1))), lambda i: F.substring(text, i, n))
        return F.array_sort(F.array_distinct(found))

    # as a lambda's argument the text is worked out once, not once for each gram
    padded = F.concat(F.lit(" "), _c(col), F.lit(" "))
    return F.when(_c(col).isNotNull(), F.transform(F.array(padded), grams)[0])
