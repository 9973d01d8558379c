"""Test the search for pairs at edit distance 1 against a brute-force comparison."""

from itertools import product

from parcelloom.operators.typos import find_one_edit_pairs
from tests.support import assert_same_rows


def classify_edit(source, target):
    def get_deletion_variants(text):
        return [text[:i] + text[i + 1 :] for i in range(len(text))]

    if source in get_deletion_variants(target):
        return "insert"
    if target in get_deletion_variants(source):
        return "delete"
    if len(source) == len(target) and sum(a != b for a, b in zip(source, target)) == 1:
        return "replace"
    return None


def test_matches_brute_force_for_short_and_long_strings(spark):
    words = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé📦", repeat=length)
    ]
    words += ["x" * 600 + suffix for suffix in ("", "a", "b", "ab", "ba")]
    left, right = words[::2] + words[-4::2], words[::3] + words[-1:]
    left, right = sorted(set(left)), sorted(set(right))
    actual_df = find_one_edit_pairs(
        spark.createDataFrame([(word,) for word in left], "source string"),
        spark.createDataFrame([(word,) for word in right], "target string"),
    )
    pairs = [(a, b, classify_edit(a, b)) for a, b in product(left, right)]
    assert_same_rows(actual_df, [pair for pair in pairs if pair[2]])
