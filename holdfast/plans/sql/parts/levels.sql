SELECT unnest(['HIGH', 'MEDIUM', 'LOW']) AS risk_level
