"""Licence family classification of paragraphs, with template matching to confirm predictions."""

import random
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from parcelloom.llm.arrays import distinct_pairs, lookup_indices
from parcelloom.llm.license_texts import (
    HARD_NEGATIVES,
    NOTICE_FORMS,
    UNKNOWN,
    UNKNOWN_NAME_FORMS,
    UNKNOWN_TEMPLATES,
    Template,
)
from parcelloom.llm.words import split_words

ORDINARY = "ordinary"

_EXAMPLES_PER_CLASS = 250

# A full stop before a digit, as in "v. 2.0", is not a sentence boundary.
_SENTENCE_BOUNDARY = re.compile(r"(?<=[.!?。])\s++(?!\d)")

# A sparse binary matrix in COO format: row and column indices of its ones, in ascending order.
Features = tuple[np.ndarray, np.ndarray]


class NgramVocabulary:
    """Vocabulary of the word unigrams and bigrams in a collection of texts."""

    def __init__(self, texts: Sequence[str]):
        self.hashes = np.unique(split_words(pa.array(texts)).ngrams(2)[1])

    def __len__(self) -> int:
        return len(self.hashes)

    def features(self, paragraphs: Sequence[str]) -> Features:
        """Encode paragraphs as sparse binary n-gram features."""
        rows, hashes = split_words(pa.array(paragraphs, pa.string())).ngrams(2)
        columns = lookup_indices(hashes, self.hashes)
        return distinct_pairs(rows[columns >= 0], columns[columns >= 0], len(self))


class TemplateMatcher:
    """Scores templates against a paragraph by weighted n-gram containment.

    N-grams are down-weighted by the number of families that use them, so a licence's name counts
    for more than the surrounding boilerplate.
    """

    def __init__(self, templates: Sequence[Template], vocabulary: NgramVocabulary):
        self.templates = templates
        self.families = np.array([template.family for template in templates])
        present = np.zeros((len(vocabulary), len(templates)), bool)
        rows, columns = vocabulary.features([template.text for template in templates])
        present[columns, rows] = True
        family_masks = {
            name: present[:, self.families == name].any(axis=1)
            for name in set(self.families)
        }
        family_counts = sum(family_masks.values())
        self._distinctive = {
            name: mask & (2 * family_counts <= len(family_masks))
            for name, mask in family_masks.items()
        }
        self._weights = present / np.maximum(family_counts, 1)[:, None] ** 0.5
        self._totals = self._weights.sum(axis=0)

    def closest(
        self, ngrams: np.ndarray, family: str | None = None
    ) -> tuple[Template, float]:
        """Return the best template (in `family`, if set) and its containment. Favours long ones."""
        matched_weights = self._weights[ngrams].sum(axis=0)
        containment = matched_weights / self._totals
        scores = matched_weights * containment**4
        best_index = (
            scores if family is None else np.where(self.families == family, scores, -1)
        ).argmax()
        return self.templates[best_index], round(containment[best_index].item(), 6)

    def without(self, ngrams: np.ndarray, family: str) -> np.ndarray:
        """Remove the n-grams used by `family`, except those shared by most families."""
        return ngrams[~self._distinctive[family][ngrams]]


def _sparse_matmul(
    rows: np.ndarray, columns: np.ndarray, dense: np.ndarray, n_rows: int
) -> np.ndarray:
    """Multiply the sparse matrix by each row of `dense`."""
    return np.array(
        [np.bincount(rows, values.take(columns), n_rows) for values in dense], float
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


class SoftmaxRegression:
    """Multinomial logistic regression on sparse features. Arrays have one row per class."""

    def __init__(self, classes: int, width: int):
        self.weights = np.zeros((classes, width))
        self.bias = np.zeros((classes, 1))

    def logits(self, features: Features, n_samples: int) -> np.ndarray:
        return _sparse_matmul(*features, self.weights, n_samples) + self.bias

    def fit(
        self, features: Features, labels: np.ndarray, steps: int = 120, l2: float = 1e-4
    ) -> None:
        """Minimise the log loss by gradient descent with momentum."""
        rows, columns = features
        targets = np.eye(len(self.bias))[:, labels]
        # Use higher learning rates for rare features so all features converge at a similar rate.
        learning_rates = 0.3 / (
            np.bincount(columns, minlength=self.weights.shape[1]) / len(labels) + 0.02
        )
        velocity = np.zeros_like(self.weights)
        for _ in range(steps):
            errors = (_softmax(self.logits(features, len(labels))) - targets) / len(
                labels
            )
            gradient = (
                _sparse_matmul(columns, rows, errors, len(learning_rates))
                + l2 * self.weights
            )
            velocity = 0.9 * velocity - learning_rates * gradient
            self.weights += velocity
            self.bias -= errors.sum(axis=1, keepdims=True)

    def calibrate(self, features: Features, labels: np.ndarray) -> None:
        """Calibrate probabilities by temperature scaling on held-out labels.

        As in Platt scaling, labels are smoothed with a pseudo-count of one, so a perfectly
        classified set does not drive every probability to 0 or 1.
        """
        logits = self.logits(features, len(labels))
        smoothing = 1 / (len(labels) + 2)
        targets = np.eye(len(self.bias))[:, labels] * (1 - smoothing) + smoothing / len(
            self.bias
        )
        scale = max(
            np.geomspace(0.25, 4, 33),
            key=lambda scale: np.sum(
                targets * np.log(_softmax(scale * logits) + 1e-300)
            ),
        )
        self.weights, self.bias = scale * self.weights, scale * self.bias


def _augment_texts(
    texts: Sequence[str], negatives: Sequence[str], rng: random.Random
) -> Iterator[str]:
    """Yield the original texts, then variants with word dropout or surrounding non-licence text."""
    yield from texts
    for text in rng.choices(texts, k=max(_EXAMPLES_PER_CLASS - len(texts), len(texts))):
        words = text.split()
        if len(words) > 12:
            del words[rng.randrange(len(words))]
        prefix, suffix = (
            rng.choice(negatives).split()[: rng.choice((0, 3, 60))] for _ in "ab"
        )
        yield " ".join([*prefix, *words, *suffix])


def _build_training_examples(
    templates: Sequence[Template], negatives: Sequence[str]
) -> list[tuple[str, str]]:
    rng = random.Random(0)
    unknown_names = [form.format("Other") for form in UNKNOWN_NAME_FORMS]
    texts_by_class = {
        ORDINARY: HARD_NEGATIVES,
        UNKNOWN: [form.format(name) for form in NOTICE_FORMS for name in unknown_names]
        + ["SPDX-License-Identifier: Other", "SPDX-License-Identifier: Other-2.0"],
    }
    for template in templates:
        texts_by_class.setdefault(template.family, []).append(template.text)
    examples = [(text, ORDINARY) for text in (*negatives, *[""] * _EXAMPLES_PER_CLASS)]
    for name, class_texts in texts_by_class.items():
        examples += [
            (text, name) for text in _augment_texts(class_texts, negatives or [""], rng)
        ]
    rng.shuffle(examples)
    return examples


class LicenseModel:
    """Classifies paragraphs as a family from `templates`, an `unknown` licence or ordinary text.

    Trains on augmented templates and on `negatives`, a bounded list of corpus paragraphs. Negatives
    that match a template are filtered out, and 20% of the examples are held out for probability
    calibration. A family is reported only if it reaches `min_probability` and a single sentence
    in the paragraph matches one of its templates with at least `min_similarity`.
    """

    def __init__(
        self,
        templates: Sequence[Template],
        negatives: Sequence[str],
        min_probability: float = 0.5,
        min_similarity: float = 0.6,
    ):
        self.min_probability = min_probability
        self.min_similarity = min_similarity
        self.classes = [
            ORDINARY,
            UNKNOWN,
            *sorted({template.family for template in templates}),
        ]
        self.vocabulary = NgramVocabulary(
            [*(t.text for t in templates), *HARD_NEGATIVES]
        )
        self.matcher = TemplateMatcher(
            [*templates, *UNKNOWN_TEMPLATES], self.vocabulary
        )
        rows, columns = self.vocabulary.features([*negatives, ""])
        ngrams_by_text = np.split(
            columns, np.searchsorted(rows, range(1, len(negatives)))
        )
        similarities = (self.matcher.closest(ngrams)[1] for ngrams in ngrams_by_text)
        negatives = [
            text
            for text, score in zip(negatives, similarities)
            if score < min_similarity
        ]

        texts, class_names = zip(*_build_training_examples(templates, negatives))
        labels = np.array([self.classes.index(name) for name in class_names])
        n_holdout = len(texts) // 5
        self.regression = SoftmaxRegression(len(self.classes), len(self.vocabulary))
        self.regression.fit(
            self.vocabulary.features(texts[n_holdout:]), labels[n_holdout:]
        )
        self.regression.calibrate(
            self.vocabulary.features(texts[:n_holdout]), labels[:n_holdout]
        )

    def _likely_statements(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, np.ndarray, float]]:
        """Yield the index, n-grams and probability of each likely licence statement."""
        rows, columns = features = self.vocabulary.features(texts)
        license_probs = 1 - _softmax(self.regression.logits(features, len(texts)))[0]
        for row in np.unique(rows[license_probs[rows] >= self.min_probability]):
            yield row, columns[
                slice(*np.searchsorted(rows, [row, row + 1]))
            ], license_probs.item(row)

    def _confirmed(self, ngrams: np.ndarray) -> Iterator[tuple]:
        """Yield a finding for each confirmed licence family in a sentence.

        Each confirmed family's distinctive n-grams are removed before predicting the next. Since a
        sentence may name several families, each probability is normalised against the ordinary and
        unknown classes only, not against other families.
        """
        remaining_ngrams = ngrams
        candidates = list(range(2, len(self.classes)))
        while candidates:
            logits = self.regression.logits(
                (np.zeros_like(remaining_ngrams), remaining_ngrams), 1
            )[:, 0]
            best_index = candidates.pop(logits[candidates].argmax())
            family = self.classes[best_index]
            probability = _softmax(logits[[best_index, 0, 1]]).item(0)
            template, similarity = self.matcher.closest(ngrams, family)
            if probability < self.min_probability or similarity < self.min_similarity:
                return
            yield family, template.license, round(probability, 6), similarity
            remaining_ngrams = self.matcher.without(remaining_ngrams, family)

    def _licenses(self, paragraph: str) -> list[tuple]:
        findings = {}
        sentences = list(dict.fromkeys(_SENTENCE_BOUNDARY.split(paragraph)))
        for sentence_index, ngrams, probability in self._likely_statements(sentences):
            if confirmed := list(self._confirmed(ngrams)):
                for finding in confirmed:
                    findings.setdefault(finding[:2], finding)
            elif (
                similarity := self.matcher.closest(ngrams, UNKNOWN)[1]
            ) >= self.min_similarity:
                findings[UNKNOWN, sentence_index] = (
                    UNKNOWN,
                    None,
                    round(probability, 6),
                    similarity,
                )
        return list(findings.values())

    def classify(self, paragraphs: Sequence[str]) -> Iterator[tuple[int, tuple]]:
        """Yield `(paragraph_index, (family, license, probability, similarity))` for each finding.

        Candidate paragraphs are confirmed sentence by sentence, so a paragraph can yield several
        licences, but words scattered across sentences do not match. Each distinct sentence without
        a confirmed family is reported as `unknown` if it is classified as a licence statement and
        matches a generic notice template. Its probability is then that of stating any licence.
        """
        for row, _, _ in self._likely_statements(paragraphs):
            for finding in self._licenses(paragraphs[row]):
                yield row, finding
