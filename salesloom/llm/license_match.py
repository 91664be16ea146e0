"""Match text passages to licence templates by sparse TF-IDF cosine similarity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesloom.llm import license_verdict as verdicts

# Minimum terms shared with a template, to avoid false positives such as the German word "mit".
MIN_SHARED_TERMS = 3

# Templates with at most this many terms are titles, which identify a licence on their own.
TITLE_TERMS = 12

# Round similarities so that floating-point summation order cannot break a tie.
DECIMALS = 9

_TERM_SEPARATOR = r"[^\pL\pN]+"
_VERDICT_SCHEMA = pa.struct(
    {
        "license": pa.string(),
        "similarity": pa.float64(),
        "licenses": pa.list_(pa.string()),
    }
)


class TemplateIndex:
    """Index of templates as sparse, L2-normalized TF-IDF vectors, with IDF taken over licences."""

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        names, texts = zip(*templates)
        self._licenses = pa.array(names)
        license_ids = self._licenses.dictionary_encode().indices.to_numpy()
        template_ids, term_ids, self._vocabulary = _tokenize(pa.array(texts))
        self._runs = [
            self._runs_of(term_ids[template_ids == i]) for i in range(len(names))
        ]
        self._all_runs = np.unique(np.concatenate(self._runs))
        template_ids, term_ids, counts = _count_terms(template_ids, term_ids)
        doc_freq = np.bincount(
            _count_terms(license_ids[template_ids], term_ids)[1],
            minlength=term_ids.max() + 2,
        )
        # The last entry is the IDF of out-of-vocabulary terms.
        self._rarity = 1 + np.log((1 + len(set(names))) / (1 + doc_freq))
        weights = self._unit_weights(template_ids, term_ids, counts)
        self._vectors = [
            (term_ids[template_ids == i], weights[template_ids == i])
            for i in range(len(names))
        ]
        self._known = {name.lower(): name for name in names}
        # Terms of the licence identifier that appear in its template, such as a name or version.
        self._naming = [
            (_term_set(name) - {"0"}) & _term_set(text) for name, text in templates
        ]

    def best_matches(
        self,
        texts: pa.Array,
        threshold: float,
        license_file_mask: pa.Array | None = None,
    ) -> list[pa.Array]:
        """Return each text's primary licence, its similarity, and a sorted list of all licences.

        Each sentence, line, paragraph and full text is matched to its nearest template. Two
        notices combined can resemble a third, so a passage replaces its nested matches only if its
        similarity is at least as high as theirs, or it shares more terms than all of them combined.

        Notices need not align with passage boundaries, so template-length windows are also scored
        wherever a template's wording appears. Overlaps go to the match that explains most terms.

        A passage missing its template's licence name or version is 'NOASSERTION', as is an unknown
        licence in an SPDX tag. The primary licence is the first tagged one, or else that of the
        passage with the most shared terms, with ties broken by higher similarity and then template
        order. Licence files use the stricter ``classify_license_file``. If no licence is found,
        the licence and similarity are null and the list is empty.
        """
        notices_by_text = defaultdict(list)
        if tagged_ids := pc.indices_nonzero(
            pc.match_substring_regex(texts, verdicts.SPDX_TAG_PATTERN)
        ).to_pylist():
            notices_by_text |= {
                i: verdicts.parse_spdx_tags(texts[i].as_py(), self._known)
                for i in tagged_ids
            }
            texts = pc.replace_substring_regex(texts, verdicts.SPDX_TAG_PATTERN, "")
        sentences, sentence_to_text, levels = _split_passages(texts)
        sentence_ids, term_ids, batch_vocab = _tokenize(sentences)
        oov_id = len(self._vocabulary)
        term_to_vocab = (
            pc.index_in(batch_vocab, value_set=self._vocabulary)
            .fill_null(oov_id)
            .to_numpy()
        )
        matches = []
        for sentence_to_passage in levels:
            passage_ids, passage_terms, counts = _count_terms(
                sentence_to_passage[sentence_ids], term_ids
            )
            hits, *match = self._nearest(
                passage_ids, term_to_vocab[passage_terms], counts, threshold
            )
            bounds = (
                sentence_to_passage.searchsorted(hits, side)
                for side in ("left", "right")
            )
            matches.append([*bounds, *match])
        start, stop, template_ids, shared_counts, cosine = map(
            np.concatenate, zip(*matches)
        )
        selected = _resolve_nested_matches(start, stop, shared_counts, cosine)
        token_matches = (
            sentence_ids.searchsorted(start),
            sentence_ids.searchsorted(stop),
            template_ids,
            shared_counts,
            cosine,
        )
        matches = [[column[selected] for column in token_matches]]
        matches += self._windows(
            sentence_to_text[sentence_ids], term_ids, term_to_vocab, threshold
        )
        start, stop, template_ids, shared_counts, cosine = map(
            np.concatenate, zip(*matches)
        )
        text_ids = sentence_to_text[sentence_ids[start]]
        text_offsets = sentence_to_text[sentence_ids].searchsorted(range(len(texts)))
        is_matched = _coverage_mask(len(term_ids), *token_matches[:2]) | _coverage_mask(
            len(term_ids), start, stop
        )
        matched_counts = np.bincount(
            sentence_to_text[sentence_ids[is_matched]], minlength=len(texts)
        )

        order = np.lexsort((template_ids, -cosine, -shared_counts, text_ids))
        for idx in order[
            np.isin(
                order, _select_disjoint_matches(start, stop, shared_counts * cosine**2)
            )
        ]:
            match_terms = batch_vocab.take(
                np.unique(term_ids[start[idx] : stop[idx]])
            ).to_pylist()
            offset = start[idx] - text_offsets[text_ids[idx]]
            notices_by_text[text_ids[idx]].append(
                self._notice(template_ids[idx], match_terms, cosine[idx], offset)
            )

        results = [verdicts.Verdict(None, None, [])] * len(texts)
        for i, notices in notices_by_text.items():
            if license_file_mask is not None and license_file_mask[i].as_py():
                results[i] = verdicts.classify_license_file(
                    notices, texts[i].as_py(), matched_counts[i]
                )
            else:
                results[i] = verdicts.classify_header(notices)
        return pa.array(results, _VERDICT_SCHEMA).flatten()

    def _notice(
        self, template_id: int, match_terms: list[str], cosine: float, start: int
    ) -> verdicts.Notice:
        required_terms = self._naming[template_id]
        name = (
            self._licenses[template_id].as_py()
            if required_terms.issubset(match_terms)
            else verdicts.UNRECOGNISED
        )
        is_title = len(self._runs[template_id]) + 2 <= TITLE_TERMS
        return verdicts.Notice(name, cosine, start, is_title or bool(required_terms))

    def _runs_of(self, term_ids: np.ndarray) -> np.ndarray:
        """Encode each trigram of term ids as a single integer."""
        base = len(self._vocabulary) + 1
        ids = term_ids.astype(np.int64)
        return (ids[:-2] * base + ids[1:-1]) * base + ids[2:]

    def _windows(
        self,
        text_ids: np.ndarray,
        term_ids: np.ndarray,
        term_to_vocab: np.ndarray,
        threshold: float,
    ) -> Iterator[list[np.ndarray]]:
        """Yield, per template, the windows that meet the threshold as matches over token ranges.

        Each trigram shared by a text and a template anchors a candidate window. Windows ignore
        sentence boundaries, so they must also contain most of the template's trigrams.
        """
        trigrams = self._runs_of(term_to_vocab[term_ids])
        seeds = np.flatnonzero(
            np.isin(trigrams, self._all_runs) & (text_ids[:-2] == text_ids[2:])
        )
        trigram_ids = self._all_runs.searchsorted(trigrams[seeds])
        for i, (template_trigrams, (template_terms, template_weights)) in enumerate(
            zip(self._runs, self._vectors)
        ):
            unique_trigrams, offsets = np.unique(template_trigrams, return_index=True)
            trigram_offsets = np.full(len(self._all_runs), -1)
            trigram_offsets[self._all_runs.searchsorted(unique_trigrams)] = offsets
            in_template = trigram_offsets[trigram_ids] >= 0
            positions = seeds[in_template]
            if 2 * len(positions) <= len(template_trigrams):
                continue
            start = positions - trigram_offsets[trigram_ids[in_template]]
            text_bounds = [
                text_ids.searchsorted(text_ids[positions], side)
                for side in ("left", "right")
            ]
            start, stop, _ = _count_terms(
                start.clip(*text_bounds),
                (start + len(template_trigrams) + 2).clip(*text_bounds),
            )
            low = positions.searchsorted(start)
            high = positions.searchsorted(stop - 2)
            is_candidate = 2 * (high - low) > len(template_trigrams)
            if not is_candidate.any():
                continue
            start, sizes, low, high = (
                start[is_candidate],
                (stop - start)[is_candidate],
                low[is_candidate],
                high[is_candidate],
            )

            window_ids = np.repeat(np.arange(len(sizes)), sizes)
            token_indices = (
                np.arange(len(window_ids))
                + (start - np.cumsum(sizes) + sizes)[window_ids]
            )
            window_ids, window_terms, counts = _count_terms(
                window_ids, term_ids[token_indices]
            )
            vocab_ids = term_to_vocab[window_terms]
            template_vector = np.zeros(len(self._rarity))
            template_vector[template_terms] = template_weights
            products = (
                self._unit_weights(window_ids, vocab_ids, counts)
                * template_vector[vocab_ids]
            )
            cosine = np.bincount(window_ids, products).round(DECIMALS)
            shared_counts = np.bincount(window_ids, products > 0)
            match = (
                positions[low],
                positions[high - 1] + 3,
                np.full(len(sizes), i),
                shared_counts,
                cosine,
            )
            yield [
                column[(cosine >= threshold) & (shared_counts >= MIN_SHARED_TERMS)]
                for column in match
            ]

    def _unit_weights(
        self, doc_ids: np.ndarray, term_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        weights = (1 + np.log(counts)) * self._rarity[term_ids]
        return weights / np.sqrt(np.bincount(doc_ids, weights**2))[doc_ids]

    def _nearest(
        self,
        passage_ids: np.ndarray,
        term_ids: np.ndarray,
        counts: np.ndarray,
        threshold: float,
    ) -> list[np.ndarray]:
        """Return passages meeting the threshold, with best template, shared term count and cosine."""
        weights = self._unit_weights(passage_ids, term_ids, counts)
        in_vocab = term_ids < len(self._vocabulary)
        # The norm of a passage's in-vocabulary weights is an upper bound on its similarity.
        upper_bound = np.sqrt(np.bincount(passage_ids, in_vocab * weights**2)).round(
            DECIMALS
        )
        mask = in_vocab & (upper_bound >= threshold)[passage_ids]
        candidates, candidate_indices = np.unique(
            passage_ids[mask], return_inverse=True
        )
        term_ids, weights = term_ids[mask], weights[mask]

        best_template, best_shared = np.zeros((2, len(candidates)), np.int64)
        best_cosine = np.zeros(len(candidates))
        for i, (template_terms, template_weights) in enumerate(self._vectors):
            template_vector = np.zeros(len(self._vocabulary))
            template_vector[template_terms] = template_weights
            products = weights * template_vector[term_ids]
            cosine = np.bincount(candidate_indices, products).round(DECIMALS)
            shared_counts = np.bincount(candidate_indices, products > 0)
            is_better = (cosine > best_cosine) & (shared_counts >= MIN_SHARED_TERMS)
            best_template[is_better], best_shared[is_better], best_cosine[is_better] = (
                i,
                shared_counts[is_better],
                cosine[is_better],
            )
        return [
            column[best_cosine >= threshold]
            for column in (candidates, best_template, best_shared, best_cosine)
        ]


def _resolve_nested_matches(
    start: np.ndarray, stop: np.ndarray, shared_counts: np.ndarray, cosine: np.ndarray
) -> np.ndarray:
    """Return the indices of matches to keep, given nested sentence ranges ordered innermost first."""
    match_by_start = np.full(stop.max(initial=0), -1)
    for i in range(len(start)):
        span = match_by_start[start[i] : stop[i]]
        inner = span[span >= 0]
        if (
            shared_counts[i] > shared_counts[inner].sum()
            or cosine[i] >= cosine[inner].max()
        ):
            span[0], span[1:] = i, -1
    return match_by_start[match_by_start >= 0]


def _select_disjoint_matches(
    start: np.ndarray, stop: np.ndarray, scores: np.ndarray
) -> list[int]:
    """Greedily select non-overlapping matches by descending score, breaking ties by input order."""
    covered = np.zeros(stop.max(initial=0), bool)
    selected = []
    for i in np.argsort(-scores, kind="stable"):
        if not covered[start[i] : stop[i]].any():
            covered[start[i] : stop[i]] = True
            selected.append(i)
    return selected


def _coverage_mask(
    num_tokens: int, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the tokens covered by any of the ranges."""
    mask = np.zeros(num_tokens, bool)
    for start, stop in zip(starts, stops):
        mask[start:stop] = True
    return mask


def _term_set(text: str) -> set[str]:
    return set(_tokenize(pa.array([text]))[2].to_pylist())


def _split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Return sentences, their text ids and their sentence-, line-, paragraph- and text-level ids."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_to_text = pc.list_parent_indices(lines_by_text).to_numpy()
    has_terms = pc.match_substring_regex(lines, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    line_to_paragraph = np.cumsum(~has_terms | (np.diff(line_to_text, prepend=0) > 0))
    sentences_by_line = pc.split_pattern(lines, ". ")
    line_ids = pc.list_parent_indices(sentences_by_line).to_numpy()
    levels = [
        np.arange(len(line_ids)),
        line_ids,
        line_to_paragraph[line_ids],
        line_to_text[line_ids],
    ]
    return sentences_by_line.flatten(), line_to_text[line_ids], levels


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's text id and term id, and the vocabulary ordered by term id."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), _TERM_SEPARATOR)
    non_empty = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(non_empty).cast(pa.string()).dictionary_encode()
    text_ids = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    return text_ids, encoded.indices.to_numpy(), encoded.dictionary


def _count_terms(
    doc_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document id, term id) pairs and their counts."""
    pairs, counts = np.unique(
        doc_ids.astype(np.int64) << 32 | term_ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
