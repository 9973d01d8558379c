SELECT 'Base_Optin_20241031.csv' AS file_name, nullif(trim(COLUMNS(*), ' ' || chr(9)), '')
FROM ({{clean_optin_list}})
