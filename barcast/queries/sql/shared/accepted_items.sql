SELECT *
FROM response_items ANTI JOIN response_errors USING (response_id)
