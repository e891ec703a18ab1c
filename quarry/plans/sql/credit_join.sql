SELECT a.*, p.* EXCLUDE (prospect_id)
FROM credit_accounts a JOIN credit_applicants p ON p.prospect_id = a.prospect_id
