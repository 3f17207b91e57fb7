SELECT dm9_account_number AS ACCOUNT_NUMBER,
       dm9_status, dm9_status_date, dm9_prior_account, dm9_note
FROM account_master
