-- The typed cases as the last write leaves them.
SELECT * FROM cases_typed
