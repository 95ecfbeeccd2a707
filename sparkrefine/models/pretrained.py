"""Run a user-supplied named entity recognition (NER) model over a text column."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf

from sparkrefine.functions.spans import Tagger

# Pickle this module by value, so executors need the model's library but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a batch of texts to the (start_char, end_char, label) spans of each.
EntityModel = Callable[[list[str]], Iterable[Iterable[tuple[int, int, str]]]]


def pretrained_tagger(load_model: Callable[[], EntityModel]) -> Tagger:
    """Return a tagger that loads the model once per task and runs it on full texts, one Arrow batch at a time."""

    @arrow_udf(
        "array<struct<start_char: int, end_char: int, label: string, mention: string>>"
    )
    def tag_entities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        fields = {
            "start_char": pa.int32(),
            "end_char": pa.int32(),
            "label": pa.string(),
            "mention": pa.string(),
        }
        for batch in batches:
            texts = [text or "" for text in batch.to_pylist()]
            entities = [
                [(start, end, label, text[start:end]) for start, end, label in spans]
                for text, spans in zip(texts, model(texts), strict=True)
            ]
            yield pa.array(entities, pa.list_(pa.struct(fields)))

    # Spark never duplicates a nondeterministic UDF call into a downstream filter, so each text is tagged once.
    return tag_entities.asNondeterministic()


def load_spacy_model(model_name: str) -> EntityModel:
    """Load a spaCy pipeline with only the components required for NER enabled."""
    try:
        import spacy
    except ImportError as error:
        raise ImportError(
            f"install spaCy and {model_name} on the executors to use this tagger"
        ) from error
    nlp = spacy.load(model_name)
    ner_components = {"tok2vec", "transformer", "entity_ruler", "ner"}
    nlp.select_pipes(
        enable=[
            component for component in nlp.pipe_names if component in ner_components
        ]
    )

    def find_spans(texts: list[str]) -> Iterator[list[tuple[int, int, str]]]:
        nlp.max_length = max(map(len, texts), default=0) + 1
        for doc in nlp.pipe(texts):
            yield [
                (entity.start_char, entity.end_char, entity.label_)
                for entity in doc.ents
            ]

    return find_spans


def spacy_tagger(model_name: str = "en_core_web_sm") -> Tagger:
    """Return a tagger for a spaCy pipeline, given its package name or a path that every executor can read."""
    return pretrained_tagger(lambda: load_spacy_model(model_name))
