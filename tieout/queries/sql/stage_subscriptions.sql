FROM subscriptions
