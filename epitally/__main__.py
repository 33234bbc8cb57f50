from epitally.cli import main

main()
