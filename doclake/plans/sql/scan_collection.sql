SELECT _id, name, email, signup_at, verified, credit FROM accounts WHERE collection = 'users'
