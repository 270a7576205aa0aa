"""Prepare text corpora for language model training.

| Module | Operator |
| --- | --- |
| `warc` | Web archive writing and split-based reading |
| `html_extraction` | Main content extraction from web pages |
| `language_id` | Language identification |
| `quality` | Quality filters with thresholds per language and source |
| `kneser_ney` | N-gram language modelling and perplexity scoring |
| `licences` | Licence detection for each file in a repository |
| `exact_dedup` | Exact deduplication of a document stream |
| `jaccard_join` | Near-duplicate document detection |
| `decontamination` | Detection of benchmark passages in documents |
| `ranked_search` | Ranked document retrieval for a batch of queries |
| `token_alignment` | Token alignment between two tokenizers |
| `chat` | Conversion of conversations to training examples |
| `packing` | Packing of tokens into fixed-length sequences |

`queries` binds these operators to a directory of tables. The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
