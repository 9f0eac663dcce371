"""Operators for building language-model training data: search, deduplication, filters, mixing, tokens and archives."""

from indikit.llm.archives import archived_pages
from indikit.llm.bpe_codec import document_encoding
from indikit.llm.mixing import document_rates
from indikit.llm.near_copies import document_near_copies
from indikit.llm.near_vectors import embedding_near_copies
from indikit.llm.neighbours import embedding_neighbours
from indikit.llm.quality import document_quality
from indikit.llm.repeated_passages import documents_without_repeats
from indikit.llm.secrets import document_secrets
from indikit.llm.token_counts import document_token_counts
from indikit.llm.toxicity import document_toxicity
from indikit.llm.whitening import whitened_embeddings

__all__ = [
    "archived_pages",
    "document_encoding",
    "document_near_copies",
    "document_quality",
    "document_rates",
    "document_secrets",
    "document_token_counts",
    "document_toxicity",
    "documents_without_repeats",
    "embedding_near_copies",
    "embedding_neighbours",
    "whitened_embeddings",
]
