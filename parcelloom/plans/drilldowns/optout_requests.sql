SELECT email_optout, date_optout, motif FROM ({{optout_records}})
