"""Score categories of harmful text with a chain of linear classifiers.

Based on Read et al., "Classifier chains for multi-label classification" (Machine Learning, 2011).
Each category's model uses the text's terms and the probabilities of all preceding categories as
features. It is trained on out-of-fold probabilities, which are as noisy as those at inference time.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from kerbcount.llm.batches import single_pass_udf, configure_arrow_batch_size
from kerbcount.llm.expressions import text_bytes
from kerbcount.llm.frames import with_struct_fields
from kerbcount.llm.linear import (
    LinearModel,
    TrainingConfig,
    cross_fit,
    draw_sample,
    present_terms,
    sigmoid,
)

THRESHOLD = 0.5


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in the order in which they are applied."""

    vocabulary: dict[str, int]
    models: dict[str, LinearModel]

    def probabilities(self, data: Column) -> Column:
        """Score UTF-8 text and return a struct with one `p_<category>` probability per category."""
        names = [f"p_{category}" for category in self.models]

        @single_pass_udf(
            StructType([StructField(name, DoubleType()) for name in names])
        )
        def predict_batch(texts: pa.Array) -> pa.Array:
            term_indices = present_terms(texts, self.vocabulary)
            chain_probs: list[np.ndarray] = []
            for model in self.models.values():
                chain_probs.append(sigmoid(model.margins(term_indices, chain_probs)))
            return pa.StructArray.from_arrays(chain_probs, names)

        return predict_batch(data)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a model for each of the `categories`, which are binary (0/1) expressions on `labels`.

    Uses at most `config.max_rows` labelled texts. A text missing a label for one category is still
    used for the others. Labels with a null or unknown `doc_id` are ignored, texts are deduplicated,
    and conflicting labels resolve to 1. A category with no positive examples flags nothing.
    """
    sample = draw_sample(docs, labels, list(categories.values()), config)
    models: dict[str, LinearModel] = {}
    chain_probs: list[np.ndarray] = []
    for target_index, category in enumerate(categories):
        models[category], oof_margins = cross_fit(
            sample, target_index, chain_probs, config.penalty
        )
        chain_probs.append(sigmoid(oof_margins))
    return ClassifierChain(sample.vocabulary, models)


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `p_<category>` probability column for each category, without a shuffle.

    Texts are never truncated, and term features are not normalized by length. Null text is treated
    as empty, and identical texts get the same scores regardless of id. Other columns pass through.
    Empty input produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, chain.probabilities(text_bytes()))


def drop_flagged(
    docs: DataFrame, chain: ClassifierChain, category: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose `category` probability is at most `threshold`, adding no columns."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(chain.probabilities(text_bytes())[f"p_{category}"] <= threshold)
