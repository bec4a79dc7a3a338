"""Fingerprints of texts from the words that follow common words (SpotSigs).

Common words are spread evenly over running text, but rare in menus and lists. Each
of them is an anchor: the next two words that are not common form a signature. So do the
first two of a text. Where no common word is near, as in other languages or in lists, a word
is an anchor itself if its hash is smaller than those of the words beside it. The set of
all signatures is the text's fingerprint.

Fingerprints are compared by Jaccard similarity. The sizes of two sets already limit
how similar they can be, so sets are sorted into classes by size, and only sets of the
same class or of neighbouring ones are compared. Everything is a column expression.

Case and signs do not count. A text of common words or signs alone is one signature
as a whole. Null and empty texts have an empty fingerprint; two of those are alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their they"
    " this to was were which will with you"
    " au aux avec ce ces dans des du elle en est et il la le les leur mais ne on ou par pas plus pour qui se ses son sont"
    " sur un une"
    " als auch auf aus bei das dem den der des die ein eine einen einer er es ist mit nach nicht sich sie sind um und von"
    " war werden wie zu zum"
    " al como con de del el ella entre era esta este fue lo los las muy más no para pero por que se sin sobre su sus una y"
).split()

#: Sets of which one is smaller than this share of the other have likeness 0.
LEAST_LIKENESS = 0.1


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """The signatures of a text as sorted hexadecimal hashes with a space between them."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    # Common words become points in front of the next word that is not: "to the cat sat" is "..cat sat ".
    marked = F.transform(words, lambda w: F.when(w == "", "").when(w.isin(COMMON_WORDS), ".").otherwise(F.concat(w, F.lit(" "))))
    chains = F.split(F.concat(F.lit("."), F.array_join(marked, "")), " ")

    def signatures(words: Column) -> Column:
        word = lambda w: F.ltrim(w, F.lit("."))
        # The last part is what follows the last word: nothing, or points.
        follows = lambda w, i: w.startswith(".") & (i < F.size(words) - 1)
        apart = lambda w, other: ~other.startswith(".") & (F.xxhash64(w) < F.xxhash64(other))
        lowest = lambda w, i: ~w.startswith(".") & apart(w, F.get(words, i - 1)) & apart(w, F.get(words, i + 1))
        anchored = lambda w, i: follows(w, i) | ((i < F.size(words) - 1) & lowest(w, i))
        both = lambda w, i: F.when(anchored(w, i), F.xxhash64(word(w), word(F.get(words, i + 1))))
        return F.when(F.size(words) > 1, F.array_distinct(F.array_compact(F.transform(words, both))))

    found = _bound(chains, signatures)
    hashes = F.coalesce(found, F.array(F.xxhash64(text)))
    hexadecimal = F.transform(hashes, lambda h: F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))))
    return F.when(F.coalesce(text, F.lit("")) == "", "").otherwise(F.array_join(F.array_sort(hexadecimal), " "))


def size_class(size: Column) -> Column:
    """Sets whose classes differ by more than one have a likeness below ``LEAST_LIKENESS``."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / -math.log(LEAST_LIKENESS))


def likeness(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints; 0 without a comparison if their sizes are too different."""
    a, b = F.split(one, " "), F.split(other, " ")
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(one == other, 1.0)
        .when((one == "") | (other == ""), 0.0)
        .when(F.abs(size_class(F.size(a)) - size_class(F.size(b))) > 1, 0.0)
        .when(F.least(F.size(a), F.size(b)) < LEAST_LIKENESS * F.greatest(F.size(a), F.size(b)), 0.0)
        .otherwise(shared / (F.size(a) + F.size(b) - shared))
    )
