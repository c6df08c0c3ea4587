-- How many different names are linked to.
SELECT count(DISTINCT pl_namespace, pl_title) AS targets FROM pagelinks
