-- The typed cases, unchanged.
SELECT * FROM cases_typed
