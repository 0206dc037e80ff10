-- Rows missing each document (once per row) over all rows of the purpose.
WITH t AS (SELECT loan_purpose, count(*) AS n FROM loan_applications GROUP BY loan_purpose),
d AS (
  SELECT loan_purpose, unnest(list_distinct(missing_documents)) AS document
  FROM loan_applications WHERE missing_documents IS NOT NULL),
c AS (SELECT loan_purpose, document, count(*) AS applications_missing FROM d GROUP BY loan_purpose, document)
SELECT c.loan_purpose, c.document, c.applications_missing, c.applications_missing::DOUBLE / t.n AS share
FROM c JOIN t ON c.loan_purpose IS NOT DISTINCT FROM t.loan_purpose
