-- From raw JSON text to a report per feed and tag. Run json_functions.sql first, and define two variables:
-- "documents", a table of (doc_id, feed, response), and "namespace", where the results go.
-- Ids rise in landing order, so a later run only adds the documents that have landed since.

CREATE TABLE IF NOT EXISTS ${namespace}.tagged_documents (
    doc_id BIGINT, feed STRING, score DOUBLE, issued DATE, version INT, misfit BOOLEAN, tags VARIANT
) USING parquet;

CREATE TABLE IF NOT EXISTS ${namespace}.document_tags (doc_id BIGINT, tag STRING) USING parquet;

-- Of equal documents in a feed the first is kept, and its fields are read as it spelled them.
INSERT INTO ${namespace}.tagged_documents
WITH parsed AS (
    -- The generator keeps the filter below from parsing each text a second time.
    SELECT doc_id, feed, explode(array(doc)) AS doc
    FROM (SELECT doc_id, feed, doc_parse(response) AS doc FROM ${documents})
), tagged AS (
    SELECT
        doc_id, feed, sha2(doc_canonical(doc), 256) AS digest,
        variant_get(doc, '$.score') AS score, variant_get(doc, '$.issued') AS issued,
        variant_get(doc, '$.meta.version') AS version, variant_get(doc, '$.tags') AS tags
    FROM parsed
    WHERE doc_length(variant_get(doc, '$.tags')) IS NOT NULL
), kept AS (
    SELECT inline(array(min_by(struct(doc_id, feed, score, issued, version, tags), doc_id)))
    FROM tagged
    GROUP BY feed, digest
), typed AS (
    SELECT *, doc_double(score) AS as_double, doc_date(issued) AS as_date, doc_int(version) AS as_int
    FROM kept ANTI JOIN ${namespace}.tagged_documents USING (doc_id)
)
SELECT
    doc_id, feed, as_double, as_date, as_int,
    as_double IS NULL AND doc_is_given(score)
        OR as_date IS NULL AND doc_is_given(issued)
        OR as_int IS NULL AND doc_is_given(version),
    tags
FROM typed;

INSERT INTO ${namespace}.document_tags
WITH unlinked AS (
    SELECT doc_id, tags FROM ${namespace}.tagged_documents ANTI JOIN ${namespace}.document_tags USING (doc_id)
), listed AS (
    SELECT doc_id, doc_text(value) AS tag FROM unlinked, LATERAL doc_elements(tags)
)
SELECT DISTINCT doc_id, tag FROM listed WHERE tag IS NOT NULL;

CREATE VIEW IF NOT EXISTS ${namespace}.tag_report AS
SELECT
    feed, tag, count(*) AS doc_count, count_if(misfit) AS misfit_docs, max(score) AS top_score,
    min(issued) AS first_issued, max(issued) AS last_issued, max(version) AS top_version
FROM ${namespace}.tagged_documents JOIN ${namespace}.document_tags USING (doc_id)
GROUP BY feed, tag;
