-- Type-2 history of people over all loads.
{{users_history}}
