"""The counts that quality rules are stated in, taken from a whole text by built-in functions.

A word is a run of anything but ASCII white space. A line ends at a line feed and holds a word.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN, let

_PHRASE_WORDS = 5
# Counts that are the number of matches of a pattern.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capital_runs": r"\p{Lu}\p{Lu}+",
    "n_letterless_words": rf"(?<![^{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])",
    "n_broken_chars": r"[\x00-\x08\uFFFD]",
}
# Counts that are the number of lines with a match.
_LINE_PATTERNS = {
    "n_bullet_lines": r"^\s*[-*•‣◦]\s",
    "n_ellipsis_lines": r"(?:\.\.\.|…)\s*$",
}


def compute_text_metrics(text: Column) -> Column:
    """A struct of all counts of a text that is not null.

    Besides those of the patterns above, they are ``n_words``, ``word_chars`` (code points in
    words), ``n_stutter_words`` (equal to the word before), ``n_repeat_words`` (inside a five-word
    phrase that occurs more than once), ``n_lines``, ``line_chars``, and ``n_dup_lines`` and
    ``dup_line_chars`` (lines equal to an earlier one).
    """

    def counts(words: Column, lines: Column) -> Column:
        stutters = F.filter(words, lambda word, place: word == F.get(words, place - 1))
        distinct_lines = F.array_distinct(lines)
        named = {
            "n_words": F.size(words),
            "word_chars": _count_characters(words),
            "n_stutter_words": F.size(stutters),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": F.size(lines),
            "line_chars": _count_characters(lines),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "dup_line_chars": _count_characters(lines)
            - _count_characters(distinct_lines),
        }
        named |= {
            name: F.regexp_count(text, F.lit(each)) for name, each in _PATTERNS.items()
        }
        named |= {
            name: _count_matching_lines(lines, each)
            for name, each in _LINE_PATTERNS.items()
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )


def _count_characters(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def _count_matching_lines(lines: Column, pattern: str) -> Column:
    return F.size(F.filter(lines, lambda line: line.rlike(pattern)))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Hashes find the few phrases that may repeat, and only those are compared as text."""

    def phrase(place: Column) -> list[Column]:
        return [words[place + ahead] for ahead in range(_PHRASE_WORDS)]

    def covered(hashes: Column) -> Column:
        suspects = _find_duplicate_positions(F.transform(hashes, _make_entry))
        spelled = F.transform(
            suspects, lambda at: _make_entry(F.concat_ws(" ", *phrase(at)), at)
        )
        repeated = F.sort_array(_find_duplicate_positions(spelled))
        some_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some_repeat, let(repeated, _count_covered_words)).otherwise(0)

    places = F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS)
    all_hashes = F.transform(places, lambda place: F.xxhash64(*phrase(place)))
    return F.when(F.size(words) > _PHRASE_WORDS, let(all_hashes, covered)).otherwise(0)


def _make_entry(key: Column, place: Column) -> Column:
    return F.struct(key.alias("key"), place.alias("place"))


def _find_duplicate_positions(entries: Column) -> Column:
    """The places of the entries whose key occurs more than once."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def repeats(entry: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)["key"]
            after = F.get(ordered, at + 1)["key"]
            return (entry["key"] == before) | (entry["key"] == after)

        return F.filter(ordered, repeats)["place"]

    return let(F.sort_array(entries), with_equal_neighbour)


def _count_covered_words(places: Column) -> Column:
    """Each phrase adds the words up to the next one's start, and at most its own."""
    own = F.lit(_PHRASE_WORDS)
    added = F.transform(
        places, lambda place, at: F.least(own, F.get(places, at + 1) - place)
    )
    return F.aggregate(added, F.lit(0), lambda total, count: total + count)
