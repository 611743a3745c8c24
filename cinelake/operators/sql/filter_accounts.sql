-- With every account filter off, all accounts pass.
SELECT * FROM accounts
