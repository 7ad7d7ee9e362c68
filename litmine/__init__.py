"""litmine: mining biomedical literature for database citations with Spark.

The package turns article XML and tagged text into tables: text zones,
sentences, tokens and part-of-speech tags, identifier candidates found by a
rule dictionary, and verdicts that decide which candidates really cite a
database record.  Every step is a ``DataFrame -> DataFrame`` function so that
jobs compose with ``DataFrame.transform`` and Catalyst plans them as a whole.

Sub-packages:

* ``sources``   - readers for dump files, dictionaries, lookup files, tagged text
* ``functions`` - column expressions (identifier normalisation, DOI prefixes, URLs)
* ``operators`` - zones, segmentation, tagging, candidates, validation, reports
* ``plans``     - the batch jobs and the named queries built from the operators
* ``streaming`` - Structured Streaming versions of the validator and loaders
"""

__version__ = "0.1.0"
