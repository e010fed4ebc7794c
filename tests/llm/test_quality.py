import math
import random
import zlib

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import random_text
from wiretone.llm import quality_classifier, queries
from wiretone.llm.quality_rules import (
    max_allowed_errors,
    calibrate,
    drop_rejected,
    evaluate_rules,
)
from wiretone.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def text_with_symbols(seed, n_symbols):
    return random_text(seed, 60) + "#" * n_symbols


class TestRules:
    @pytest.mark.parametrize("n", [0, 1, 58, 59, 300, 1000])
    @pytest.mark.parametrize("risk, doubt", [(0.05, 0.05), (0.01, 0.001), (0.3, 0.2)])
    def test_binomial_bound_is_exact(self, n, risk, doubt):
        pmf = [math.comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n + 1)]
        assert max_allowed_errors(n, risk, doubt) == (np.cumsum(pmf) <= doubt).sum() - 1

    def test_base_signals_for_edge_case_rows(self, cluttered, odd_rows):
        phrase = random_text(7, 15)
        boundary_texts = [
            random_text(8, 49),
            random_text(8, 50),
            f"{phrase}\n{phrase}\n{random_text(9, 30)}",
        ]
        boundary_texts.append(f"{phrase} {phrase} x " * 2)
        rows = [
            (doc_id, text, None)
            for doc_id, text in odd_rows + list(enumerate(boundary_texts, 200))
        ]
        documents = cluttered(DOCUMENTS_SCHEMA, rows)
        cutoffs = calibrate(
            documents, cluttered(LABELS_SCHEMA, [(101, 1), (102, None), (None, 0)])
        )
        expected = [
            (doc_id, *brute_force.compute_base_signals(text))
            for doc_id, text, _ in rows
        ]
        assert cutoffs.isEmpty()
        assert_rows_equal(
            evaluate_rules(documents, cutoffs).select("doc_id", *BASE_SIGNAL_COLUMNS),
            expected,
        )
        filtered_df = drop_rejected(documents, cutoffs)
        assert filtered_df.dtypes == documents.dtypes
        assert_rows_equal(
            filtered_df.select("doc_id"), [row[:1] for row in expected if not row[-1]]
        )

    def test_calibrates_certified_cutoff_per_stratum(self, table):
        rng, rows, labels = random.Random(0), [], []
        # Symbols are normal in code. In the noisy stratum most documents are bad and the classes
        # overlap, so only the binomial bound stops the cutoff from rejecting many good documents.
        for lang, n_good, good_range, n_bad, bad_range in [
            (None, 600, (0, 5), 60, (100, 200)),
            ("code", 600, (100, 200), 60, (600, 900)),
            ("noisy", 1500, (0, 200), 3000, (100, 300)),
            ("rare", 20, (0, 5), 20, (100, 200)),
        ]:
            for quality, symbol_range in [(1, good_range)] * n_good + [
                (0, bad_range)
            ] * n_bad:
                labels.append((len(rows), quality))
                rows.append(
                    (
                        len(rows),
                        text_with_symbols(len(rows), rng.randrange(*symbol_range)),
                        lang,
                    )
                )
        cutoffs = calibrate(
            table(DOCUMENTS_SCHEMA, *rows), table(LABELS_SCHEMA, *labels)
        )
        noisy_cutoff = cutoffs.filter("stratum = 'noisy' and rule = 'symbols'").first()
        assert (
            0
            < noisy_cutoff.n_good_rejected
            <= max_allowed_errors(1500, 0.05 / 4, 0.1 / 16)
        )

        strata = [None, "code", "rare", "new"]
        test_rows = [
            (n, text_with_symbols(n, 150), lang) for n, lang in enumerate(strata)
        ]
        assert_rows_equal(
            evaluate_rules(table(DOCUMENTS_SCHEMA, *test_rows), cutoffs).select(
                "doc_id", "failed_rules", "kept"
            ),
            [(0, ["symbols"], False), (1, [], True), (2, [], True), (3, [], True)],
        )
        unseen_rows = [
            (n, text_with_symbols(-n, rng.randrange(200)), "noisy") for n in range(2000)
        ]
        assert drop_rejected(
            table(DOCUMENTS_SCHEMA, *unseen_rows), cutoffs
        ).count() >= 2000 * (1 - noisy_cutoff.risk)

    def test_cutoffs_and_verdicts_match_brute_force(self, table):
        rng, rows, labels = random.Random(1), [], {}
        for n in range(2600):
            # Synthetic documents. Bad ones have more of one defect, but the classes overlap.
            defect_counts = [rng.randrange(6) for _ in range(4)]
            defect_counts[n // 2 % 4] += 0 if n % 5 else rng.randrange(1, 9)
            symbols, capitals, words, lines = defect_counts
            defects = (
                "#" * 4 * symbols
                + "A" * 5 * capitals
                + " go" * 2 * words
                + "\nmore" * lines
            )
            rows.append(
                (n, random_text(n, rng.randrange(45, 90)) + defects, "ab"[n % 2])
            )
            labels |= {n: int(n % 5 > 0)} if n < 2400 else {}
        documents = table(DOCUMENTS_SCHEMA, *rows)
        cutoffs = calibrate(documents, table(LABELS_SCHEMA, *labels.items()))

        expected_cutoffs, expected_verdicts = [], []
        for lang in "ab":
            levels = {
                n: brute_force.compute_rule_levels(text)
                for n, text, doc_lang in rows
                if doc_lang == lang
            }
            labelled = [
                (levels[n], labels[n]) for n in levels if n in labels and levels[n]
            ]
            cutoff_by_rule = {
                rule: brute_force.select_certified_cutoff(
                    labelled, rule, 0.05 / 4, 0.1 / 2 / 4
                )
                for rule in labelled[0][0]
            }
            expected_cutoffs += [(lang, *pair) for pair in cutoff_by_rule.items()]
            for n, doc_levels in levels.items():
                expected_verdicts.append(
                    (
                        n,
                        bool(doc_levels)
                        and all(
                            doc_levels[r] <= cutoff_by_rule[r] for r in cutoff_by_rule
                        ),
                    )
                )
        assert all(cutoff < 1000 for _, _, cutoff in expected_cutoffs)
        assert_rows_equal(cutoffs.select("stratum", "rule", "cutoff"), expected_cutoffs)
        assert_rows_equal(
            evaluate_rules(documents, cutoffs).select("doc_id", "kept"),
            expected_verdicts,
        )

    def test_calibrates_all_rules_given_enough_labels_for_one_hypothesis_test(
        self, table
    ):
        # Synthetic low-quality texts: each passes the base rules and fails one calibrated rule.
        def make_bad_texts(seed):
            return {
                "symbols": text_with_symbols(seed, 150),
                "capitals": random_text(seed, 60).upper(),
                "repeated_words": f"{random_text(seed, 60)} {'buy it now ' * 12}",
                "repeated_lines": random_text(seed, 60, line_words=3).replace(
                    "\n", "\nmore\n"
                ),
            }

        sizes, rows, labels = (71, 72, 174, 285), [], []
        for n_good in sizes:
            good_examples = [(1, random_text(seed, 60)) for seed in range(n_good)]
            bad_examples = [
                (0, text) for seed in range(5) for text in make_bad_texts(seed).values()
            ]
            for quality, text in good_examples + bad_examples:
                labels.append((len(rows), quality))
                rows.append((len(rows), text, str(n_good)))
        cutoffs = calibrate(
            table(DOCUMENTS_SCHEMA, *rows), table(LABELS_SCHEMA, *labels)
        )
        assert cutoffs.filter("n_good_rejected > 0 or stratum = '71'").isEmpty()

        cases = [
            ([], random_text(999, 60)),
            *(([rule], text) for rule, text in make_bad_texts(999).items()),
        ]
        test_rows = [
            (n, text, str(size))
            for size in sizes[1:]
            for n, (_, text) in enumerate(cases)
        ]
        verdicts = evaluate_rules(table(DOCUMENTS_SCHEMA, *test_rows), cutoffs).select(
            "doc_id", "failed_rules"
        )
        assert_rows_equal(verdicts, [(n, cases[n][0]) for n, _, _ in test_rows])

    def test_rules_in_same_sequence_share_error_budget(self, table):
        # Synthetic low-quality texts. One of each kind is labelled good, but the error budget
        # allows only one false rejection.
        bad_texts = [text_with_symbols(0, 150), random_text(0, 60).upper()]
        texts = [random_text(seed, 60) for seed in range(78)] + bad_texts * 6
        documents = table(
            DOCUMENTS_SCHEMA, *((n, text, "en") for n, text in enumerate(texts))
        )
        labels = table(LABELS_SCHEMA, *((n, int(n < 80)) for n in range(len(texts))))
        n_false_rejections = sum(
            row.n_good_rejected for row in calibrate(documents, labels).collect()
        )
        assert n_false_rejections == max_allowed_errors(80, 0.05, 0.1) == 1

    def test_empty_tables(self, table):
        assert evaluate_rules(
            table(DOCUMENTS_SCHEMA),
            calibrate(table(DOCUMENTS_SCHEMA), table(LABELS_SCHEMA)),
        ).isEmpty()

    def test_job(self, spark, sample_dir, sample_rows):
        verdicts = queries.rule_verdicts(spark, sample_dir)
        texts = sample_rows("documents", "doc_id", "text")
        labels = sample_rows("labels", "doc_id", "quality")
        expected = [
            (doc_id, *brute_force.compute_base_signals(text)) for doc_id, text in texts
        ]
        assert_rows_equal(verdicts.select("doc_id", *BASE_SIGNAL_COLUMNS), expected)
        assert verdicts.filter("base_failed and kept").isEmpty()
        rejected_ids = {
            row.doc_id
            for row in verdicts.filter("not base_failed and not kept").collect()
        }
        assert {quality for doc_id, quality in labels if doc_id in rejected_ids} == {0}


class TestClassifier:
    @pytest.fixture
    def examples(self):
        """Return documents and labels whose classes differ only in the order of two words."""
        endings = ["good very", "very good", "very good"]
        rows = [(n, f"{random_text(n, 10)} {endings[n % 3]}") for n in range(200, 400)]
        return rows, [(n, int(n % 3 > 0)) for n, _ in rows]

    def test_learns_bigrams_and_scores_edge_case_rows(
        self, docs, cluttered, examples, odd_rows
    ):
        rows, labels = examples
        edge_case_labels = [
            (0, 1),
            (1, None),
            (None, 0),
            (102, 1),
            (102, 1),
            (101, 0),
            (101, 1),
            (5, 7),
        ]
        documents = docs(rows + odd_rows)
        model = quality_classifier.train(
            documents, cluttered(LABELS_SCHEMA, labels[:150] + edge_case_labels)
        )
        scores = collect_sorted_rows(quality_classifier.score(documents, model))
        assert len(scores) == len(rows + odd_rows)
        assert all(0 <= score <= 1 for _, score in scores)
        score_by_id = dict(scores)
        assert score_by_id[0] == score_by_id[1] == score_by_id[2]
        assert all(
            (score_by_id[doc_id] > 0.5) == quality for doc_id, quality in labels[150:]
        )

    @pytest.mark.parametrize(
        "bound, most", [({"max_rows": 30}, 30), ({"max_bytes": 1400}, 22)]
    )
    def test_training_sample_is_bounded_and_deterministic(
        self, docs, table, examples, monkeypatch, bound, most
    ):
        monkeypatch.setattr(
            quality_classifier, "fit", lambda rows, *_: list(map(list, rows))
        )
        documents = docs(examples[0])
        labels = table(LABELS_SCHEMA, *examples[1])
        sample = quality_classifier.train(documents, labels, **bound)
        assert most - 3 <= len(sample) <= most
        assert sample == quality_classifier.train(
            documents.repartition(3), labels, **bound
        )

    @pytest.mark.parametrize("cost", [0.05, 1.0])
    def test_ratios_and_weights_match_dense_solver(self, monkeypatch, cost):
        monkeypatch.setattr(quality_classifier, "_TOLERANCE", 1e-5)
        monkeypatch.setattr(quality_classifier, "_MAX_EPOCHS", 5000)
        rng = np.random.default_rng(0)
        is_good = np.arange(60) % 3 > 0
        features = (
            rng.random((60, 25)) < rng.uniform(0.1, 0.6, (2, 25))[is_good.astype(int)]
        )
        model = quality_classifier._fit_linear_svm(
            list(map(np.flatnonzero, features)), is_good, cost
        )

        ratios, weights = brute_force.fit_naive_bayes_svm(features, is_good, cost)
        assert model.ratios[:25] == pytest.approx(ratios, abs=1e-5)
        assert [*model.weights[:25], model.intercept] == pytest.approx(
            weights, abs=1e-3
        )
        assert not model.ratios[25:].any() and not model.weights[25:].any()

    def test_held_out_labels_do_not_affect_scores(
        self, spark, docs, table, examples, tmp_path
    ):
        def compute_scores(name, should_flip):
            labels = [
                (n, q ^ should_flip(zlib.crc32(b"%d" % n) % 4)) for n, q in examples[1]
            ]
            docs(examples[0]).write.parquet(table_path(tmp_path / name, "documents"))
            table(LABELS_SCHEMA, *labels).write.parquet(
                table_path(tmp_path / name, "labels")
            )
            return collect_sorted_rows(
                queries.quality_scores(spark, str(tmp_path / name))
            )

        baseline_scores = compute_scores("given", lambda _: False)
        assert compute_scores("held out", lambda fold: fold == 2) == baseline_scores
        assert compute_scores("learned from", lambda fold: fold == 1) != baseline_scores

    def test_reloaded_model_produces_same_scores(
        self, spark, docs, table, examples, tmp_path
    ):
        documents = docs(examples[0])
        path = str(tmp_path / "model")
        model = quality_classifier.train(documents, table(LABELS_SCHEMA, *examples[1]))
        quality_classifier.save_model(spark, model, path)
        reloaded_scores = quality_classifier.score(
            documents, quality_classifier.load_model(spark, path)
        )
        assert dict(collect_sorted_rows(reloaded_scores)) == dict(
            collect_sorted_rows(quality_classifier.score(documents, model))
        )

        quality_classifier.save_model(
            spark, model._replace(weights=model.weights[:8]), f"{path}2"
        )
        with pytest.raises(ValueError, match="no model"):
            quality_classifier.load_model(spark, f"{path}2")

    def test_too_few_labels_produce_constant_score(self, docs, table):
        documents = docs([(1, "a"), (2, "b"), (3, None)])
        for labels, expected in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
            model = quality_classifier.train(documents, table(LABELS_SCHEMA, *labels))
            scores = quality_classifier.score(documents, model)
            assert_rows_equal(scores, [(n, expected) for n in (1, 2, 3)])
        model = quality_classifier.train(docs([]), table(LABELS_SCHEMA))
        assert quality_classifier.score(docs([]), model).isEmpty()

    def test_job_is_accurate_on_held_out_labels(self, spark, sample_dir, sample_rows):
        labels = dict(sample_rows("labels", "doc_id", "quality"))
        rows = queries.quality_scores(spark, sample_dir).collect()
        assert len(rows) == len(sample_rows("documents", "doc_id"))
        assert all(
            row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
        )
        assert all(row.predicted == (row.score >= 0.7) for row in rows)
        for quality in (0, 1):
            class_rows = [
                row
                for row in rows
                if row.held_out and labels.get(row.doc_id) == quality
            ]
            assert np.mean([row.predicted == quality for row in class_rows]) >= 0.9
