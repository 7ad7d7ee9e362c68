"""Column expressions for identifiers: normalisation, DOI prefixes and lookup URLs.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The DOI prefix that is always accepted, whatever the registry says
# (the Protein Data Bank's DOI namespace).
ALLOW_LISTED_DOI_PREFIX = "10.2210/"

# Registry lookup URL templates (printf style): DOIs resolve at doi.org, other
# domains are searched by accession or by id.
DOI_URL_TEMPLATE = "https://doi.org/%s"
SEARCH_URL_TEMPLATE = "https://registry.example/search/%s?query=acc:%s%%20OR%%20id:%s"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_id(db, raw_id, empty_as_null: bool = True) -> Column:
    """Normalise a raw identifier before lookups.

    In order: unless ``db`` is ``doi``, cut at the first ``.`` (drops version
    suffixes such as ``.2``); drop one trailing ``)``; upper-case with full
    Unicode rules.  No trimming.  An id that is or becomes empty (such as
    ``.``) gives null unless ``empty_as_null`` is false.  Applying it twice
    changes nothing, except that an id ending in two ``)`` loses one per pass.
    """
    db, raw_id = _col(db), _col(raw_id)
    cut = F.when(db.eqNullSafe(F.lit("doi")), raw_id).otherwise(F.substring_index(raw_id, ".", 1))
    unbracketed = F.regexp_replace(cut, r"\)$", "")
    if not empty_as_null:
        return F.upper(unbracketed)
    normalized = F.upper(unbracketed)
    return F.when(normalized.isNull() | (normalized == ""), F.lit(None).cast("string")).otherwise(normalized)


def doi_prefix(doi) -> Column:
    """The text before the first ``/`` of a DOI, or the empty string when there is none."""
    doi = _col(doi)
    return F.when(F.instr(doi, "/") > 0, F.substring_index(doi, "/", 1)).otherwise(F.lit(""))


def clean_doi(doi) -> Column:
    """Trim, drop a leading ``https://doi.org/`` and lower-case a catalogue DOI."""
    trimmed = F.trim(_col(doi))
    return F.lower(F.regexp_replace(trimmed, r"^https://doi\.org/", ""))


def escape_id_for_url(raw_id) -> Column:
    """Escape only ``#``, ``[`` and ``]``; everything else, ``/`` included, stays."""
    c = _col(raw_id)
    return F.replace(F.replace(F.replace(c, F.lit("#"), F.lit("%23")), F.lit("["), F.lit("%5B")),
                     F.lit("]"), F.lit("%5D"))


def lookup_url(domain, norm_id) -> Column:
    """Registry URL of an id: doi.org for DOIs, the search template otherwise.

    Null when the domain is null or empty.
    """
    domain, esc = _col(domain), escape_id_for_url(norm_id)
    doi_url = F.format_string(DOI_URL_TEMPLATE, esc)
    search = F.format_string(SEARCH_URL_TEMPLATE, domain, esc, esc)
    return (F.when(domain.isNull() | (domain == ""), F.lit(None).cast("string"))
            .when(domain == "doi", doi_url).otherwise(search))


def registry_id(raw_id) -> Column:
    """Registry ids are compared trimmed and upper-cased."""
    return F.upper(F.trim(_col(raw_id)))
